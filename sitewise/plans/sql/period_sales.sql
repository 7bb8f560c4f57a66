-- County sales for the latest month present, ranked by revenue and by line mean.
-- with: clean_pos, latest
WITH g AS (
  SELECT lower(trim(store_county)) AS county,
         CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
         count(DISTINCT customer_id) AS unique_customers,
         count(DISTINCT transaction_id) AS total_transactions,
         count(DISTINCT store_id) AS store_count,
         CAST(sum(final_price_kes) AS DECIMAL(18,2)) AS total_revenue_kes,
         avg(CAST(final_price_kes AS DOUBLE)) AS avg_transaction_value_kes
  FROM clean_pos, latest
  WHERE transaction_date >= latest.start AND transaction_date < latest.start + INTERVAL 1 MONTH
  GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue_kes DESC, county) AS INTEGER) AS revenue_rank,
       CAST(row_number() OVER (ORDER BY avg_transaction_value_kes DESC, county) AS INTEGER) AS value_rank
FROM g
