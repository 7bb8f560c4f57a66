-- Economic indicators outside plausible ranges (bounds inclusive).
WITH v AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g') AS DOUBLE) END AS gdp,
         CASE WHEN regexp_full_match(regexp_replace(inflation_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(inflation_rate, '[ \r\n]', '', 'g') AS DOUBLE) END AS infl,
         CASE WHEN regexp_full_match(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g') AS DOUBLE) END AS unemp
  FROM economic),
c AS (
  SELECT count(*) FILTER (WHERE gdp < -10 OR gdp > 20) AS gdp_out_of_range,
         count(*) FILTER (WHERE infl < 0 OR infl > 50) AS inflation_out_of_range,
         count(*) FILTER (WHERE unemp < 0 OR unemp > 50) AS unemployment_out_of_range
  FROM v)
SELECT *, CASE WHEN gdp_out_of_range + inflation_out_of_range + unemployment_out_of_range > 0
               THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM c
