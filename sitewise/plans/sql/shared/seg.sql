seg AS (
  SELECT county, customer_segment,
         count(DISTINCT customer_id) AS segment_customers,
         avg(CAST(lifetime_value_kes AS DOUBLE)) AS avg_ltv_kes,
         CAST(trunc(sum(purchase_frequency_monthly) / count(purchase_frequency_monthly)) AS INTEGER) AS avg_purchase_frequency,
         avg(CAST(avg_transaction_value_kes AS DOUBLE)) AS avg_transaction_kes,
         count(DISTINCT CASE WHEN customer_status = 'Active' THEN customer_id END) AS active_customers,
         count(DISTINCT CASE WHEN customer_status = 'Inactive' THEN customer_id END) AS inactive_customers
  FROM clean_crm GROUP BY county, customer_segment)
