-- Coverage and inflation profile of the monthly county indicators.
WITH v AS (
  SELECT county, year_month,
         CASE WHEN regexp_full_match(regexp_replace(year, '[ \r\n]', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(year, '[ \r\n]', '', 'g') AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(regexp_replace(inflation_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(inflation_rate, '[ \r\n]', '', 'g') AS DOUBLE) END AS infl,
         regexp_full_match(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS gdp_ok,
         regexp_full_match(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS unemp_ok
  FROM economic),
c AS (
  SELECT count(DISTINCT lower(trim(county))) AS counties,
         count(DISTINCT year_month) AS periods,
         min(y) AS min_year, max(y) AS max_year,
         avg(infl) AS inflation_mean, min(infl) AS inflation_min, max(infl) AS inflation_max,
         stddev_samp(infl) AS inflation_stddev,
         count(*) FILTER (WHERE year_month IS NULL OR gdp_ok IS NOT TRUE OR infl IS NULL
                          OR unemp_ok IS NOT TRUE) AS null_values,
         count(*) FILTER (WHERE abs(infl) > 20) AS extreme_inflation
  FROM v)
SELECT *, CASE WHEN null_values > 0 THEN 'HIGH' WHEN extreme_inflation > 0 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM c
