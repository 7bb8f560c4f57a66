-- Per county as stored: customers, mean lifetime value, truncated mean frequency, active customers.
-- with: clean_crm
SELECT county, count(DISTINCT customer_id) AS total_customers, avg(CAST(lifetime_value_kes AS DOUBLE)) AS avg_ltv_kes,
       CAST(trunc(sum(purchase_frequency_monthly) / count(purchase_frequency_monthly)) AS INTEGER) AS avg_purchase_frequency,
       count(DISTINCT CASE WHEN customer_status = 'Active' THEN customer_id END) AS active_customers
FROM clean_crm GROUP BY county
