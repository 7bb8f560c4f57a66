-- The ten counties with the greatest final location score.
-- with: clean_pos, customer_value, dim_county
SELECT CAST(row_number() OVER (ORDER BY final_location_score DESC NULLS LAST, county_id) AS INTEGER) AS rank,
       county_id, county_name, final_location_score, expansion_priority, store_count
FROM dim_county QUALIFY rank <= 10
