-- Missing or out-of-area candidate site coordinates (box -4.5..4 by 34..41).
WITH v AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(latitude, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(latitude, '[ \r\n]', '', 'g') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(regexp_replace(longitude, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(longitude, '[ \r\n]', '', 'g') AS DOUBLE) END AS lon
  FROM gis_locations),
c AS (
  SELECT count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS missing,
         count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL
                          AND (lat < -4.5 OR lat > 4 OR lon < 34 OR lon > 41)) AS outside_box,
         avg(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END) AS avg_latitude,
         avg(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END) AS avg_longitude
  FROM v)
SELECT *, CASE WHEN missing + outside_box > 0 THEN 'HIGH' ELSE 'LOW' END AS severity FROM c
