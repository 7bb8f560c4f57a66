-- The ten counties with the greatest competitive intensity.
-- with: clean_pos, customer_value, dim_county, competitive_intensity
SELECT CAST(row_number() OVER (ORDER BY competitive_intensity_score DESC NULLS LAST, county_name) AS INTEGER) AS rank,
       county_name, competitive_intensity_level, competitive_intensity_score, market_share_percentage, total_stores
FROM competitive_intensity QUALIFY rank <= 10
