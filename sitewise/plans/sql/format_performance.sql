-- Mean revenue per square metre, mean efficiency and store count per format.
-- with: clean_pos, customer_value, sp
SELECT store_format, avg(CAST(revenue_per_sqm AS DOUBLE)) AS avg_revenue_per_sqm, avg(CAST(efficiency_score AS DOUBLE)) AS avg_efficiency,
       count(*) AS store_count
FROM sp GROUP BY store_format
