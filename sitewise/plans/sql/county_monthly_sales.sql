-- Per store-county key and month: customers, transactions, stores, revenue, line mean.
-- with: clean_pos
SELECT lower(trim(store_county)) AS county,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT store_id) AS store_count,
       CAST(sum(final_price_kes) AS DECIMAL(18,2)) AS total_revenue_kes,
       avg(CAST(final_price_kes AS DOUBLE)) AS avg_transaction_value_kes
FROM clean_pos GROUP BY 1, 2, 3
