-- Composite infrastructure index per county with the latest month's revenue attached.
-- with: counties, own, master, clean_pos, latest, sales
SELECT m.county_id, m.county_name, m.road_infrastructure_score, m.public_transport_score, m.internet_penetration,
       0.4 * CAST(m.road_infrastructure_score AS DOUBLE) + 0.3 * CAST(m.public_transport_score AS DOUBLE)
         + 0.3 * CAST(m.internet_penetration AS DOUBLE) AS infrastructure_composite,
       s.total_revenue_kes, s.unique_customers
FROM master m LEFT JOIN sales s ON s.ckey = lower(trim(m.county_name))
