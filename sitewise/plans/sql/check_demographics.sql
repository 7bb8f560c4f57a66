-- Implausible or missing county population, area, density and unemployment.
WITH v AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(population_2023, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(population_2023, '[ \r\n]', '', 'g') AS DOUBLE) END AS pop,
         CASE WHEN regexp_full_match(regexp_replace(area_sqkm, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(area_sqkm, '[ \r\n]', '', 'g') AS DOUBLE) END AS area,
         CASE WHEN regexp_full_match(regexp_replace(population_density_psqkm, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(population_density_psqkm, '[ \r\n]', '', 'g') AS DOUBLE) END AS density,
         CASE WHEN regexp_full_match(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(unemployment_rate, '[ \r\n]', '', 'g') AS DOUBLE) END AS unemp
  FROM gis_counties),
c AS (
  SELECT count(*) FILTER (WHERE pop <= 0) AS nonpositive_population,
         count(*) FILTER (WHERE area <= 0) AS nonpositive_area,
         count(*) FILTER (WHERE density > 10000) AS high_density,
         count(*) FILTER (WHERE unemp > 50) AS high_unemployment,
         count(*) FILTER (WHERE pop IS NULL OR area IS NULL OR unemp IS NULL) AS null_inputs
  FROM v)
SELECT *, CASE WHEN high_density + high_unemployment + null_inputs > 0 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM c
