-- Revenue per square metre of rival stores where revenue and size parse and size > 0.
WITH v AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(estimated_monthly_revenue_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(estimated_monthly_revenue_kes, '[ \r\n]', '', 'g') AS DOUBLE) END AS rev,
         CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(store_size_sqm, '[ \r\n]', '', 'g') AS DOUBLE) END AS size
  FROM competitor_stores),
r AS (SELECT rev / size AS rps FROM v WHERE rev IS NOT NULL AND size > 0),
c AS (
  SELECT count(*) AS rows_checked, avg(rps) AS rps_mean, min(rps) AS rps_min, max(rps) AS rps_max,
         count(*) FILTER (WHERE rps < 1000 OR rps > 50000) AS outside_wide,
         count(*) FILTER (WHERE rps < 2000 OR rps > 30000) AS outside_narrow
  FROM r)
SELECT *, CASE WHEN outside_wide > 0 THEN 'HIGH' WHEN outside_narrow > 0 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM c
