chains AS (
  SELECT CASE WHEN trim(coalesce(county, '')) = '' THEN 'unknown' ELSE lower(trim(county)) END AS ckey,
         count(DISTINCT trim(coalesce(competitor_id, ''))) AS total_competitors
  FROM competitor_stores WHERE store_id IS NOT NULL AND strpos(upper(store_id), 'DUP') = 0 GROUP BY 1),
master AS (
  SELECT c.county_id, c.county_name, c.population, c.population_density, c.urbanization_rate,
         c.avg_household_income, c.unemployment_rate, c.poverty_rate, c.road_infrastructure_score,
         c.public_transport_score, c.internet_penetration, c.literacy_rate, c.security_index,
         coalesce(o.own_stores, 0) AS own_stores, coalesce(h.total_competitors, 0) AS total_competitors
  FROM counties c
  LEFT JOIN own o ON o.ckey = lower(trim(c.county_name))
  LEFT JOIN chains h ON h.ckey = lower(trim(c.county_name)))
