-- Counties with income above 100,000 and fewer than five rival stores.
-- with: clean_pos, customer_value, dim_county
SELECT county_id, county_name, avg_household_income_kes, competitor_density, store_count
FROM dim_county WHERE avg_household_income_kes > 100000 AND competitor_density < 5
