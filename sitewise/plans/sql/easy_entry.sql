-- Underserved or low-intensity counties with their entry barrier.
-- with: clean_pos, customer_value, dim_county, competitive_intensity
SELECT county_name, competitive_intensity_level, entry_barrier_score, population
FROM competitive_intensity WHERE underserved_market_flag OR competitive_intensity_level = 'Low'
