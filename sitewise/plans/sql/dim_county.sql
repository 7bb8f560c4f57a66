-- County profile with demand, economy, competition and composite scores.
-- with: clean_pos, customer_value, dim_county
SELECT * FROM dim_county
