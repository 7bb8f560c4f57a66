-- The ten stores with the greatest efficiency score.
-- with: clean_pos, customer_value, sp
SELECT CAST(row_number() OVER (ORDER BY efficiency_score DESC NULLS LAST, store_id) AS INTEGER) AS rank,
       store_id, store_name, county, revenue_per_sqm, efficiency_score, total_revenue_kes
FROM sp QUALIFY rank <= 10
