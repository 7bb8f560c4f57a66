sales AS (
  SELECT lower(trim(store_county)) AS ckey,
         CAST(sum(final_price_kes) AS DECIMAL(18,2)) AS total_revenue_kes,
         count(DISTINCT customer_id) AS unique_customers
  FROM clean_pos, latest
  WHERE transaction_date >= latest.start AND transaction_date < latest.start + INTERVAL 1 MONTH
  GROUP BY 1)
