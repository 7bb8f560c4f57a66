-- Rows, distinct ids and repeated ids in the raw customer extract.
SELECT count(*) AS total_records,
       count(DISTINCT customer_id) AS unique_ids,
       count(*) - count(DISTINCT customer_id) AS duplicate_count,
       100.0 * (count(*) - count(DISTINCT customer_id)) / NULLIF(count(*), 0) AS duplicate_pct,
       'CRITICAL' AS severity
FROM crm
