cs AS (
  SELECT CASE WHEN trim(coalesce(county, '')) = '' THEN 'unknown' ELSE lower(trim(county)) END AS ckey,
         trim(coalesce(competitor_id, '')) AS competitor_id,
         CASE WHEN CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END < 0 THEN 0
              WHEN CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END > 10000 THEN coalesce(CASE WHEN regexp_full_match(substr(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 3), '[+-]?[0-9]+')
                                                     THEN TRY_CAST(substr(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 3) AS INTEGER) END, 0)
              ELSE CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END END AS store_size_sqm
  FROM competitor_stores WHERE store_id IS NOT NULL AND strpos(upper(store_id), 'DUP') = 0),
chains AS (
  SELECT cs.ckey, cs.competitor_id, c.competitor_name, count(*) AS n,
         CAST(trunc(sum(cs.store_size_sqm)::DOUBLE / count(cs.store_size_sqm)) AS BIGINT) AS mean_size
  FROM cs JOIN competitors c ON c.competitor_id = cs.competitor_id
  GROUP BY cs.ckey, cs.competitor_id, c.competitor_name),
per_county AS (
  SELECT ckey, sum(n) AS rival_stores, count(competitor_name) AS named_chains,
         CAST(trunc(sum(mean_size)::DOUBLE / count(mean_size)) AS BIGINT) AS avg_competitor_size,
         string_agg(competitor_name || ' (' || CAST(n AS VARCHAR) || ')', ', ' ORDER BY n DESC, competitor_name ASC) AS rival_list
  FROM chains GROUP BY ckey),
m0 AS (
  SELECT d.county_name, d.store_count AS ours, coalesce(p.rival_stores, 0) AS rivals, d.population_2023 AS pop,
         coalesce(p.named_chains, 0) AS named_chains, coalesce(p.avg_competitor_size, 0) AS size, p.rival_list
  FROM dim_county d LEFT JOIN per_county p ON p.ckey = lower(trim(d.county_name))),
m1 AS (
  SELECT *, CAST(CAST(CASE WHEN ours + rivals = 0 THEN 0.0 ELSE 100.0 * ours / (ours + rivals) END AS VARCHAR) AS DECIMAL(5,2)) AS share,
         CAST(CAST(CASE WHEN pop = 0 THEN 0.0 ELSE 100000.0 * (ours + rivals) / pop END AS VARCHAR) AS DECIMAL(10,4)) AS per100k,
         CAST(CAST(CASE WHEN pop = 0 THEN 0.0 ELSE 100000.0 * rivals / pop END AS VARCHAR) AS DECIMAL(10,4)) AS rivals100k
  FROM m0),
m2 AS (
  -- the share in hundredths of a percent, so that the index is exact until it is rounded
  SELECT *, CAST(share * 100 AS BIGINT) AS u FROM m1),
m3 AS (
  SELECT *,
         CAST(CASE WHEN rivals > 0 THEN (2 * (rivals * u * u + (10000 - u) * (10000 - u)) + 10000 * rivals) // (20000 * rivals)
                   ELSE (u * u + 5000) // 10000 END AS DECIMAL(38,0)) * 0.0001 AS hhi,
         CAST(0.3 * least(rivals100k, 100) + 2 * least(named_chains, 10)
              + CASE WHEN size > 300 THEN 10 WHEN size > 200 THEN 6 WHEN size > 100 THEN 3 ELSE 0 END
              + CASE WHEN share < 30 THEN 30 WHEN share < 50 THEN 20 WHEN share < 70 THEN 10 ELSE 0 END AS DECIMAL(18,2)) AS intensity
  FROM m2),
competitive_intensity AS (
  SELECT county_name, CAST(ours + rivals AS INTEGER) AS total_stores, CAST(ours AS INTEGER) AS our_store_count,
         CAST(rivals AS INTEGER) AS competitor_store_count, share AS market_share_percentage, CAST(pop AS INTEGER) AS population,
         per100k AS stores_per_100k, rivals100k AS competitors_per_100k, CAST(hhi AS DECIMAL(5,4)) AS herfindahl_index,
         coalesce(nullif(rival_list, ''), 'No Competitors') AS top_3_competitors,
         CAST(size AS DECIMAL(10,2)) AS avg_competitor_size, intensity AS competitive_intensity_score,
         CASE WHEN intensity > 80 THEN 'Very High' WHEN intensity > 60 THEN 'High' WHEN intensity > 40 THEN 'Moderate'
              ELSE 'Low' END AS competitive_intensity_level,
         CAST(0.6 * intensity + 40 * hhi AS DECIMAL(18,2)) AS entry_barrier_score,
         CASE WHEN intensity > 80 THEN 'Avoid - High Competition'
              WHEN intensity > 60 AND share < 20 THEN 'Defend - Strong Competition'
              WHEN intensity > 40 AND share > 50 THEN 'Expand - Dominant Position'
              WHEN intensity < 40 AND share < 30 THEN 'Enter - Low Competition'
              WHEN rivals = 0 THEN 'Aggressive Expansion - No Competition'
              ELSE 'Selective Growth' END AS recommended_strategy,
         CASE WHEN intensity > 70 THEN 'High' WHEN intensity > 50 THEN 'Medium' ELSE 'Low' END AS pricing_pressure_level,
         CAST(100 - intensity AS DECIMAL(18,2)) AS market_growth_potential,
         coalesce(intensity > 70, false) AS saturated_market_flag,
         coalesce(rivals = 0 AND pop > 50000, false) AS underserved_market_flag,
         coalesce(share > 50, false) AS dominant_position_flag
  FROM m3)
