-- The ten best recommended sites.
-- with: clean_pos, customer_value, dim_county, location_scoring
SELECT CAST(row_number() OVER (ORDER BY overall_location_score DESC NULLS LAST, location_id) AS INTEGER) AS rank,
       location_id, site_name, county, overall_location_score, recommendation, estimated_monthly_potential_kes
FROM location_scoring WHERE recommendation = 'Recommended' QUALIFY rank <= 10
