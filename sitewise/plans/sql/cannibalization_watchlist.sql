-- Stores at cannibalization risk.
-- with: clean_pos, customer_value, sp
SELECT store_id, county, store_name, competitors_in_county, vs_county_average FROM sp WHERE cannibalization_risk
