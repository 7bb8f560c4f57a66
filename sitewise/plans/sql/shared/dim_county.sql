cc AS (
  SELECT county_id, county_name,
         CASE WHEN regexp_full_match(regexp_replace(population_2023, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(population_2023, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS pop_parsed,
         CASE WHEN regexp_full_match(regexp_replace(area_sqkm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(area_sqkm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(18,2)) END AS area_parsed,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(urbanization_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(urbanization_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS urbanization_rate,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(poverty_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(poverty_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS poverty_rate,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(literacy_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(literacy_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS literacy_rate,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(avg_household_income_kes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(avg_household_income_kes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS income,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(road_infrastructure_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(road_infrastructure_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(3,1)) END, 5.0), 1.0), 10.0) AS DECIMAL(3,1)) AS road,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(public_transport_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(public_transport_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(3,1)) END, 5.0), 1.0), 10.0) AS DECIMAL(3,1)) AS transport,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(internet_penetration, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(internet_penetration, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS internet,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(commercial_rent_kes_psqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(commercial_rent_kes_psqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS rent,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(business_registration_days, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(business_registration_days, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END, 0) AS reg_days,
         CAST(trunc(CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(security_index, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(security_index, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(3,1)) END, 5.0), 1.0), 10.0) AS DECIMAL(3,1))) AS INTEGER) AS security_index,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(latitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(latitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(10,6)) END, 0) AS DECIMAL(10,6)) AS latitude,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(longitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(longitude, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(10,6)) END, 0) AS DECIMAL(10,6)) AS longitude,
         major_towns
  FROM gis_counties),
counties AS (
  SELECT *, coalesce(pop_parsed, 0) AS population,
         CASE WHEN pop_parsed IS NOT NULL AND area_parsed IS NOT NULL AND area_parsed <> 0
              THEN CAST(CAST(sign(pop_parsed) * sign(area_parsed) *
                             ((2 * abs(CAST(pop_parsed AS HUGEINT)) * 10000 + abs(CAST(area_parsed * 100 AS HUGEINT)))
                              // (2 * abs(CAST(area_parsed * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
              ELSE CAST(0 AS DECIMAL(18,2)) END AS density
  FROM cc),
demand AS (
  SELECT lower(trim(primary_county)) AS ckey, count(*) AS total_customers,
         -- mean of two-place scores, rounded half up to 6 places
         CAST((2 * sum(CAST(customer_value_score * 100 AS HUGEINT)) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38,6)) * 0.000001 AS avg_score,
         count(*) FILTER (WHERE value_tier IN ('Platinum', 'Gold'))::DOUBLE / count(*)::DOUBLE AS hv_ratio,
         count(*) FILTER (WHERE churn_risk_flag)::DOUBLE / count(*)::DOUBLE AS churn_ratio
  FROM customer_value GROUP BY 1),
own AS (
SELECT lower(trim(county)) AS ckey, count(DISTINCT store_id) AS n_stores FROM stores GROUP BY 1),
rivals AS (
  SELECT CASE WHEN trim(coalesce(county, '')) = '' THEN 'unknown' ELSE lower(trim(county)) END AS ckey, count(*) AS n_rivals
  FROM competitor_stores WHERE store_id IS NOT NULL AND strpos(upper(store_id), 'DUP') = 0 GROUP BY 1),
econ AS (
  SELECT lower(trim(county)) AS ckey, year_month,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS unemp, coalesce(CASE WHEN regexp_full_match(regexp_replace(inflation_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(inflation_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS infl,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS gdp, coalesce(CASE WHEN regexp_full_match(regexp_replace(retail_sales_index, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(retail_sales_index, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS retail
  FROM economic WHERE county IS NOT NULL AND trim(county) <> ''),
latest AS (
  SELECT * FROM econ QUALIFY row_number() OVER (PARTITION BY ckey ORDER BY year_month DESC NULLS LAST,
         infl DESC, unemp DESC, gdp DESC, retail DESC) = 1),
base AS (
  SELECT c.*, coalesce(d.total_customers, 0) AS total_customers, coalesce(d.avg_score, 0) AS avg_score,
         coalesce(d.hv_ratio, 0) AS hv_ratio, coalesce(d.churn_ratio, 0) AS churn_ratio,
         coalesce(o.n_stores, 0) AS n_stores, coalesce(r.n_rivals, 0) AS n_rivals,
         l.unemp, l.infl, l.gdp, l.retail
  FROM counties c
  LEFT JOIN demand d ON d.ckey = lower(trim(c.county_name))
  LEFT JOIN own o ON o.ckey = lower(trim(c.county_name))
  LEFT JOIN rivals r ON r.ckey = lower(trim(c.county_name))
  LEFT JOIN latest l ON l.ckey = lower(trim(c.county_name))),
scored AS (
  SELECT *,
         CASE WHEN population = 0 THEN 0.0 ELSE 100000.0 * n_stores / population END AS store_density,
         CASE WHEN n_stores = 0 THEN 0.0 ELSE n_rivals::DOUBLE / n_stores END AS saturation,
         10 * (0.4 * road + 0.3 * internet + 0.3 * transport) AS infra,
         0.25 * (density * 0.02 + urbanization_rate + least(income * 0.0005, 100) + avg_score) AS attract
  FROM base),
scored2 AS (
  SELECT *, 0.6 * infra + 0.4 * urbanization_rate AS ready,
         CAST(infl + 0.6 * unemp AS DOUBLE) + 20 * churn_ratio AS risk
  FROM scored),
dim_county AS (
  SELECT county_id, county_name, CAST(population AS INTEGER) AS population_2023,
         CAST(density AS DECIMAL(10,2)) AS population_density_psqkm, urbanization_rate, poverty_rate, literacy_rate,
         CAST(income AS DECIMAL(12,2)) AS avg_household_income_kes,
         unemp AS latest_unemployment_rate, infl AS latest_inflation_rate, gdp AS latest_gdp_growth_rate,
         retail AS latest_retail_sales_index,
         CAST(road AS DECIMAL(5,2)) AS road_infrastructure_score, internet AS internet_penetration,
         CAST(transport AS DECIMAL(5,2)) AS public_transport_score, CAST(rent AS DECIMAL(10,2)) AS commercial_rent_kes_psqm,
         reg_days AS business_registration_days, CAST(security_index AS DECIMAL(5,2)) AS security_index,
         CAST(total_customers AS INTEGER) AS total_customers, CAST(avg_score AS DECIMAL(5,2)) AS avg_customer_value_score,
         CAST(CAST(hv_ratio AS VARCHAR) AS DECIMAL(5,2)) AS high_value_customer_ratio, CAST(CAST(churn_ratio AS VARCHAR) AS DECIMAL(5,2)) AS churn_risk_ratio,
         CAST(n_stores AS INTEGER) AS store_count, CAST(n_rivals AS INTEGER) AS competitor_density,
         CAST(CAST(store_density AS VARCHAR) AS DECIMAL(10,4)) AS store_density, CAST(CAST(saturation AS VARCHAR) AS DECIMAL(10,4)) AS market_saturation,
         CAST(infra AS DECIMAL(18,2)) AS infrastructure_score, CAST(attract AS DECIMAL(18,2)) AS market_attractiveness_score,
         CAST(ready AS DECIMAL(18,2)) AS expansion_readiness_score, CAST(CAST(risk AS VARCHAR) AS DECIMAL(18,2)) AS risk_score,
         CAST(CAST(CAST(0.4 * attract + 0.4 * ready AS DOUBLE) - 0.2 * risk AS VARCHAR) AS DECIMAL(18,2)) AS final_location_score,
         CASE WHEN attract > 70 THEN 'High' WHEN attract >= 40 THEN 'Medium' ELSE 'Low' END AS expansion_priority,
         coalesce(income >= 80000 AND hv_ratio >= 0.25 AND saturation < 3, false) AS premium_store_viable,
         coalesce(infl > 10 OR unemp > 12, false) AS risk_flag,
         latitude, longitude, major_towns
  FROM scored2)
