-- Per own store: sales, efficiency against the 90th percentile, county gap and risk flags.
-- with: clean_pos, customer_value, sp
SELECT * FROM sp
