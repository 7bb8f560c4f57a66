-- Coverage, penetration and revenue gaps per county with a recommended action.
-- with: clean_pos, customer_value, dim_county, market_gap
SELECT * FROM market_gap
