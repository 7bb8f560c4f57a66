-- Rival concentration, intensity, entry barrier and strategy per county.
-- with: clean_pos, customer_value, dim_county, competitive_intensity
SELECT * FROM competitive_intensity
