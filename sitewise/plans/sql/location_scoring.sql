-- Candidate sites scored on site quality, county market and competition.
-- with: clean_pos, customer_value, dim_county, location_scoring
SELECT * FROM location_scoring
