-- Per county, stores and underperforming stores, where any underperform.
-- with: clean_pos, customer_value, sp
SELECT county, count(*) AS total_stores, count(*) FILTER (WHERE underperforming_flag) AS underperforming_stores
FROM sp GROUP BY county HAVING count(*) FILTER (WHERE underperforming_flag) > 0
