-- Per own-store county key: own stores, rival chains, rival revenue (each store once) and ratio.
WITH rivals AS (
  SELECT trim(coalesce(store_id, '')) AS store_id, trim(coalesce(competitor_id, '')) AS competitor_id,
         CASE WHEN trim(coalesce(county, '')) = '' THEN 'unknown' ELSE lower(trim(county)) END AS ckey,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(estimated_monthly_revenue_kes, '(?i)ksh|kes', '', 'g'), '[, \r\n]', '', 'g'),
                                                      '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                THEN regexp_replace(regexp_replace(estimated_monthly_revenue_kes, '(?i)ksh|kes', '', 'g'), '[, \r\n]', '', 'g') END
                           AS DECIMAL(18,2)), 0) AS revenue
  FROM competitor_stores
  WHERE store_id IS NOT NULL AND strpos(upper(store_id), 'DUP') = 0),
own AS (SELECT lower(trim(county)) AS ckey, count(DISTINCT store_id) AS own_stores FROM stores GROUP BY 1),
r AS (
  SELECT ckey, count(DISTINCT competitor_id) AS competitor_count, sum(revenue) AS rev
  FROM (SELECT DISTINCT ON (ckey, store_id) * FROM rivals ORDER BY ckey, store_id) GROUP BY ckey)
SELECT own.ckey AS county, own.own_stores, coalesce(r.competitor_count, 0) AS competitor_count,
       CAST(coalesce(r.rev, 0) AS DECIMAL(18,2)) AS competitor_estimated_revenue,
       coalesce(r.competitor_count, 0) / (own.own_stores + 0.1) AS competition_ratio
FROM own LEFT JOIN r USING (ckey)
