-- Counties flagged for economic risk.
-- with: clean_pos, customer_value, dim_county
SELECT county_id, county_name, latest_inflation_rate, latest_unemployment_rate, risk_flag FROM dim_county WHERE risk_flag
