-- Segment figures rolled up per county as stored, with unweighted means and a retention rate.
-- with: clean_crm, seg
SELECT county, CAST(sum(segment_customers) AS BIGINT) AS segment_customers, avg(avg_ltv_kes) AS avg_ltv_kes,
       avg(CAST(avg_purchase_frequency AS DOUBLE)) AS avg_purchase_frequency,
       CAST(sum(active_customers) AS BIGINT) AS active_customers, CAST(sum(inactive_customers) AS BIGINT) AS inactive_customers,
       100.0 * sum(active_customers) / NULLIF(sum(active_customers) + sum(inactive_customers), 0) AS retention_rate
FROM seg GROUP BY county
