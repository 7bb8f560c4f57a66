-- Revenue, units and transactions per category over repaired sale lines.
-- with: clean_pos
SELECT category, CAST(sum(final_price_kes) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT transaction_id) AS transactions
FROM clean_pos GROUP BY category
