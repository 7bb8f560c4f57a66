-- Chain-wide sales, basket value, lines per basket and selling stores.
-- with: clean_pos
SELECT CAST(sum(final_price_kes) AS DECIMAL(18,2)) AS total_sales,
       count(DISTINCT transaction_id) AS transactions,
       CAST(sum(final_price_kes) AS DOUBLE) / NULLIF(count(DISTINCT transaction_id), 0) AS avg_basket_value,
       count(*)::DOUBLE / NULLIF(count(DISTINCT transaction_id), 0) AS avg_lines_per_transaction,
       count(DISTINCT store_id) AS stores_with_sales
FROM clean_pos
