sites AS (
  SELECT *, lower(trim(county)) AS ckey, CASE WHEN regexp_full_match(regexp_replace(latitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(latitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(10,6)) END AS lat, CASE WHEN regexp_full_match(regexp_replace(longitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(longitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(10,6)) END AS lon
  FROM gis_locations),
valid_sites AS (
SELECT ckey, location_id, lat, lon FROM sites WHERE lat IS NOT NULL AND lon IS NOT NULL),
filled AS (
  SELECT s.*, v.lat AS prev_lat, v.lon AS prev_lon
  FROM sites s ASOF LEFT JOIN valid_sites v ON v.ckey = s.ckey AND s.location_id > v.location_id),
clean_locations AS (
  SELECT 'LOC-' || upper(substr(regexp_replace(county, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 4)) || '-' || substr(location_id, 9, 10) AS location_id,
         county, site_name,
         CAST(coalesce(lat, prev_lat + 0.000034, 0) AS DECIMAL(10,6)) AS latitude,
         CAST(coalesce(lon, prev_lon + 0.000134, 0) AS DECIMAL(10,6)) AS longitude,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(visibility_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(visibility_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END, 0) AS visibility_score, coalesce(CASE WHEN regexp_full_match(regexp_replace(accessibility_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(accessibility_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END, 0) AS accessibility_score,
         CASE WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(estimated_daily_traffic, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(estimated_daily_traffic, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END, 0) > 1000 THEN coalesce(CASE WHEN regexp_full_match(substr(regexp_replace(estimated_daily_traffic, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 3), '[+-]?[0-9]+')
                                                   THEN TRY_CAST(substr(regexp_replace(estimated_daily_traffic, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 3) AS INTEGER) END, 0)
              ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(estimated_daily_traffic, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(estimated_daily_traffic, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END, 0) END AS estimated_daily_traffic,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(parking_capacity, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(parking_capacity, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END, 0) AS parking_capacity, zoning,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(property_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(property_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS property_size_sqm,
         building_condition, coalesce(CASE WHEN regexp_full_match(regexp_replace(competition_within_1km, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(competition_within_1km, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END, 0) AS competition_within_1km, complementary_businesses,
         CAST(coalesce(try_strptime(substr(regexp_replace(last_survey_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%Y-%m-%d'), try_strptime(substr(regexp_replace(last_survey_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%m/%d/%Y')) AS DATE) AS last_survey_date, ckey
  FROM filled),
rival_rev AS (
  SELECT CASE WHEN trim(coalesce(county, '')) = '' THEN 'unknown' ELSE lower(trim(county)) END AS ckey, count(*) AS n,
         -- decimal mean half up to 6 places, then to 2
         CAST(((2 * sum(CAST(coalesce(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(estimated_monthly_revenue_kes, '(?i)ksh|kes', '', 'g'), '[, \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                     THEN regexp_replace(regexp_replace(estimated_monthly_revenue_kes, '(?i)ksh|kes', '', 'g'), '[, \r\n]', '', 'g') END AS DECIMAL(18,2)), 0) * 100 AS HUGEINT)) * 10000 + count(*)) // (2 * count(*)) + 5000) // 10000
              AS DECIMAL(38,0)) * 0.01 AS mean_rev
  FROM competitor_stores WHERE store_id IS NOT NULL AND strpos(upper(store_id), 'DUP') = 0 GROUP BY 1),
l0 AS (
  SELECT l.*, d.population_2023 AS county_population, d.avg_household_income_kes AS county_income_kes,
         d.latest_unemployment_rate AS county_unemployment_rate, d.store_count AS county_store_count,
         d.competitor_density AS county_competitor_density, d.market_attractiveness_score AS market,
         coalesce(r.n, 0) AS rivals, r.mean_rev
  FROM clean_locations l
  LEFT JOIN dim_county d ON lower(trim(d.county_name)) = l.ckey
  LEFT JOIN rival_rev r ON r.ckey = l.ckey),
l1 AS (
  SELECT *, 0.3 * visibility_score + 0.3 * accessibility_score + 0.4 * least(5 * parking_capacity, 100) AS site,
         CASE WHEN rivals >= 5 THEN 0 WHEN rivals >= 3 THEN 20 WHEN rivals >= 1 THEN 40 ELSE 80 END AS competition
  FROM l0),
location_scoring AS (
  SELECT location_id, county, site_name, latitude, longitude, visibility_score, accessibility_score,
         estimated_daily_traffic, parking_capacity, zoning, CAST(property_size_sqm AS DECIMAL(10,2)) AS property_size_sqm,
         building_condition, competition_within_1km, complementary_businesses, last_survey_date,
         county_population, county_income_kes, county_unemployment_rate, county_store_count, county_competitor_density,
         CAST(market AS DECIMAL(5,2)) AS county_market_score, CAST(rivals AS INTEGER) AS nearby_competitors,
         CAST(mean_rev AS DECIMAL(18,2)) AS avg_competitor_revenue,
         CAST(site AS DECIMAL(18,2)) AS site_quality_score, CAST(market AS DECIMAL(18,2)) AS market_potential_score,
         CAST(competition AS DECIMAL(18,2)) AS competition_score,
         CAST(0.4 * site + 0.4 * market + 0.2 * competition AS DECIMAL(18,2)) AS overall_location_score,
         CASE WHEN site > 70 AND market > 70 AND competition > 60 THEN 'Recommended'
              WHEN site > 50 AND market > 60 AND competition > 40 THEN 'Consider' ELSE 'Not Recommended' END AS recommendation,
         CASE WHEN county_income_kes > 150000 AND property_size_sqm > 500 THEN 'Supermarket'
              WHEN county_income_kes > 80000 AND property_size_sqm > 200 THEN 'Neighborhood Store'
              WHEN property_size_sqm > 100 THEN 'Convenience Store' ELSE 'Express Store' END AS suggested_store_format,
         CAST(estimated_daily_traffic * CASE WHEN county_income_kes > 150000 THEN 750 WHEN county_income_kes > 80000 THEN 270
                                             ELSE 120 END AS DECIMAL(18,2)) AS estimated_monthly_potential_kes,
         coalesce(site > 80 AND market > 80, false) AS quick_win_flag,
         coalesce(market > 90 AND site > 60, false) AS long_term_flag,
         coalesce(zoning IN ('Commercial', 'Mixed Use') AND building_condition IN ('Good', 'Excellent'), false)
           AS infrastructure_ready_flag
  FROM l1)
