-- The ten customers with the greatest value score.
-- with: clean_pos, customer_value
SELECT CAST(row_number() OVER (ORDER BY customer_value_score DESC, customer_id) AS INTEGER) AS rank,
       customer_id, primary_county, value_tier, customer_value_score, total_spend_kes, total_transactions
FROM customer_value QUALIFY rank <= 10
