-- Count and share of repaired sale lines per payment method.
-- with: clean_pos
SELECT payment_method AS value, count(*) AS row_count,
       100.0 * count(*) / (SELECT count(*) FROM clean_pos) AS percentage
FROM clean_pos GROUP BY payment_method
