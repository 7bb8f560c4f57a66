-- Count and share of sale lines with the anonymous customer sentinel.
SELECT count(*) AS lines,
       count(*) FILTER (WHERE customer_id = 'ANONYMOUS') AS sentinel_lines,
       100.0 * count(*) FILTER (WHERE customer_id = 'ANONYMOUS') / NULLIF(count(*), 0) AS sentinel_pct,
       CAST(floor(0.05 * count(*)) AS BIGINT) AS target_lines
FROM pos
