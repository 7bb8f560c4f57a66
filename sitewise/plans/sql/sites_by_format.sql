-- Mean score, count and mean potential of recommended sites per format.
-- with: clean_pos, customer_value, dim_county, location_scoring
SELECT suggested_store_format, avg(CAST(overall_location_score AS DOUBLE)) AS avg_score, count(*) AS location_count,
       avg(CAST(estimated_monthly_potential_kes AS DOUBLE)) AS avg_potential
FROM location_scoring WHERE recommendation = 'Recommended' GROUP BY suggested_store_format
