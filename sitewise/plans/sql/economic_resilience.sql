-- Stability score per county key from indicator volatility, retail activity and growth.
WITH clean_economic AS (
  SELECT CASE WHEN trim(county) = '' THEN NULL ELSE trim(county) END AS county,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS gdp_growth_rate,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(inflation_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(regexp_replace(inflation_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS inflation_rate,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS unemployment_rate,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(consumer_confidence_index, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(regexp_replace(consumer_confidence_index, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS consumer_confidence_index,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(retail_sales_index, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(regexp_replace(retail_sales_index, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS retail_sales_index
  FROM economic),
g AS (
  SELECT lower(trim(county)) AS county,
         stddev_samp(CAST(inflation_rate AS DOUBLE)) AS inflation_volatility,
         stddev_samp(CAST(unemployment_rate AS DOUBLE)) AS unemployment_volatility,
         stddev_samp(CAST(consumer_confidence_index AS DOUBLE)) AS confidence_volatility,
         avg(CAST(retail_sales_index AS DOUBLE)) AS avg_retail_sales_index,
         avg(CAST(gdp_growth_rate AS DOUBLE)) AS avg_gdp_growth
  FROM clean_economic WHERE county IS NOT NULL GROUP BY 1),
s AS (
  SELECT *, 0.25 * ((100.0 - coalesce(inflation_volatility, 0)) / 100.0 + (100.0 - coalesce(unemployment_volatility, 0)) / 100.0
                    + coalesce(avg_retail_sales_index, 0) / 200.0 + (coalesce(avg_gdp_growth, 0) + 5.0) / 10.0) AS resilience_score
  FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY resilience_score DESC, county) AS INTEGER) AS score_rank,
       CAST(row_number() OVER (ORDER BY inflation_volatility DESC NULLS LAST, county) AS INTEGER) AS volatility_rank
FROM s
