-- County master plus the indicators of the economy-wide latest month.
-- with: counties, own, master
WITH latest AS (
  SELECT DISTINCT lower(trim(county)) AS ckey,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(gdp_growth_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS gdp_growth_rate,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(inflation_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(inflation_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS inflation_rate,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(retail_sales_index, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(retail_sales_index, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS retail_sales_index,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(consumer_confidence_index, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(consumer_confidence_index, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS consumer_confidence_index,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(retail_vacancy_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(retail_vacancy_rate, '[ \r\n]', '', 'g') AS DECIMAL(5,2)) END, 0) AS retail_vacancy_rate
  FROM economic
  WHERE year_month = (SELECT max(year_month) FROM economic) AND trim(county) <> ''),
latest1 AS (
  SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY ckey ORDER BY gdp_growth_rate DESC, inflation_rate DESC,
         retail_sales_index DESC, consumer_confidence_index DESC, retail_vacancy_rate DESC) = 1)
SELECT m.county_id, m.county_name, m.population, m.own_stores, m.total_competitors,
       l.gdp_growth_rate, l.inflation_rate, l.retail_sales_index, l.consumer_confidence_index, l.retail_vacancy_rate,
       (l.gdp_growth_rate IS NOT NULL AND l.inflation_rate IS NOT NULL AND l.retail_sales_index IS NOT NULL
        AND l.consumer_confidence_index IS NOT NULL AND l.retail_vacancy_rate IS NOT NULL) AS is_complete
FROM master m LEFT JOIN latest1 l ON l.ckey = lower(trim(m.county_name))
