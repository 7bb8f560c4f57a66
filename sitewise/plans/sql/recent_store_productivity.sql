-- Trailing three-month productivity per own store up to 2025-12-31.
-- with: clean_pos
WITH r AS (
  SELECT store_id, count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(final_price_kes) AS DECIMAL(18,2)) AS total_revenue_kes,
         avg(CAST(final_price_kes AS DOUBLE)) AS avg_transaction_kes, count(*) AS total_transactions
  FROM clean_pos
  WHERE transaction_date >= DATE '2025-09-30' AND transaction_date <= DATE '2025-12-31'
  GROUP BY store_id),
j AS (
  SELECT r.store_id, s.store_name, s.county, s.format, CAST(trim(s.size_sqm) AS INTEGER) AS size_sqm,
         r.unique_customers, r.total_revenue_kes, r.avg_transaction_kes, r.total_transactions,
         CAST(r.total_revenue_kes AS DOUBLE) / CAST(trim(s.size_sqm) AS INTEGER) AS revenue_per_sqm,
         r.unique_customers::DOUBLE / CAST(trim(s.size_sqm) AS INTEGER) AS customers_per_sqm
  FROM r JOIN stores s ON s.store_id = r.store_id)
SELECT *, CAST(row_number() OVER (ORDER BY revenue_per_sqm DESC NULLS LAST, store_id) AS INTEGER) AS rank_best,
       CAST(row_number() OVER (ORDER BY revenue_per_sqm ASC NULLS LAST, store_id) AS INTEGER) AS rank_worst
FROM j
