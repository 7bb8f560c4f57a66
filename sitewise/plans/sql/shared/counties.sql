clean_counties AS (
  SELECT county_id, county_name,
         CASE WHEN regexp_full_match(regexp_replace(population_2023, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(population_2023, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS pop_parsed,
         CASE WHEN regexp_full_match(regexp_replace(area_sqkm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(area_sqkm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(18,2)) END AS area_parsed,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(urbanization_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(urbanization_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS urbanization_rate,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(avg_household_income_kes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(avg_household_income_kes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS avg_household_income,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(unemployment_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(unemployment_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS unemployment_rate,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(poverty_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(poverty_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS poverty_rate,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(road_infrastructure_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(road_infrastructure_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(3,1)) END, 5.0), 1.0), 10.0) AS DECIMAL(3,1)) AS road_infrastructure_score,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(public_transport_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(public_transport_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(3,1)) END, 5.0), 1.0), 10.0) AS DECIMAL(3,1)) AS public_transport_score,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(internet_penetration, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(internet_penetration, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS internet_penetration,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(literacy_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(literacy_rate, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(5,2)) END, 0) AS DECIMAL(5,2)) AS literacy_rate,
         CAST(trunc(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(security_index, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(security_index, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(3,1)) END, 5.0), 1.0), 10.0)) AS INTEGER) AS security_index
  FROM gis_counties),
counties AS (
  SELECT *, coalesce(pop_parsed, 0) AS population,
         CASE WHEN pop_parsed IS NOT NULL AND area_parsed IS NOT NULL AND area_parsed <> 0
              -- population / area rounded half up to cents, in exact integer arithmetic
              THEN CAST(CAST(sign(pop_parsed) * sign(area_parsed) *
                             ((2 * abs(CAST(pop_parsed AS HUGEINT)) * 10000 + abs(CAST(area_parsed * 100 AS HUGEINT)))
                              // (2 * abs(CAST(area_parsed * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
              ELSE CAST(0 AS DECIMAL(18,2)) END AS population_density
  FROM clean_counties)
