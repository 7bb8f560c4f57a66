-- Pearson correlation of the infrastructure index with latest-month revenue (missing revenue as 0).
-- with: counties, own, master, clean_pos, latest, sales
WITH idx AS (
SELECT m.county_id, m.county_name, m.road_infrastructure_score, m.public_transport_score, m.internet_penetration,
       0.4 * CAST(m.road_infrastructure_score AS DOUBLE) + 0.3 * CAST(m.public_transport_score AS DOUBLE)
         + 0.3 * CAST(m.internet_penetration AS DOUBLE) AS infrastructure_composite,
       s.total_revenue_kes, s.unique_customers
FROM master m LEFT JOIN sales s ON s.ckey = lower(trim(m.county_name)))
SELECT covar_samp(infrastructure_composite, coalesce(CAST(total_revenue_kes AS DOUBLE), 0.0))
       / NULLIF(stddev_samp(infrastructure_composite) * stddev_samp(coalesce(CAST(total_revenue_kes AS DOUBLE), 0.0)), 0) AS correlation,
       count(*) AS counties
FROM idx
