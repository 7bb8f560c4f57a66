-- Active customers per own store by normalised county key.
WITH cu AS (
  SELECT lower(trim(county)) AS county,
         count(DISTINCT CASE WHEN customer_status = 'Active' THEN customer_id END) AS active_customers
  FROM crm WHERE lower(trim(county)) IS NOT NULL GROUP BY 1),
o AS (SELECT lower(trim(county)) AS county, count(DISTINCT store_id) AS own_stores FROM stores GROUP BY 1),
r AS (SELECT lower(trim(county)) AS county, count(DISTINCT store_id) AS rival_stores FROM competitor_stores GROUP BY 1),
j AS (
  SELECT cu.county, cu.active_customers, coalesce(o.own_stores, 0) AS own_stores,
         coalesce(r.rival_stores, 0) AS rival_stores
  FROM cu LEFT JOIN o USING (county) LEFT JOIN r USING (county))
SELECT county, active_customers, own_stores, rival_stores,
       active_customers / NULLIF(own_stores, 0)::DOUBLE AS customers_per_store,
       CASE WHEN own_stores = 0 OR active_customers / NULLIF(own_stores, 0)::DOUBLE > 10000
                 OR active_customers / NULLIF(own_stores, 0)::DOUBLE < 1000 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM j
