-- Four monitored quality metrics against targets; at or below target counts as met.
WITH m AS (
  SELECT 'Data Completeness (CRM Email)' AS metric_name,
         100.0 - round(100.0 * (SELECT count(*) FILTER (WHERE email IS NULL) FROM crm) / (SELECT count(*) FROM crm), 2) AS current_value,
         95.0 AS target_value
  UNION ALL
  SELECT 'Transaction Data Validity',
         round(100.0 * (SELECT count(*) FILTER (WHERE regexp_full_match(regexp_replace(final_price_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                               AND CAST(regexp_replace(final_price_kes, '[ \r\n]', '', 'g') AS DOUBLE) >= 0) FROM pos)
               / (SELECT count(*) FROM pos), 2), 99.9
  UNION ALL
  SELECT 'Geographic Data Completeness',
         round(100.0 * (SELECT count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) FROM gis_locations)
               / (SELECT count(*) FROM gis_locations), 2), 98.0
  UNION ALL
  SELECT 'Time Series Continuity',
         round(100.0 * (SELECT count(DISTINCT year_month) FROM economic
                        WHERE regexp_full_match(regexp_replace(year, '[ \r\n]', '', 'g'), '[+-]?[0-9]+')
                          AND TRY_CAST(regexp_replace(year, '[ \r\n]', '', 'g') AS INTEGER) = 2023) / 12.0, 2), 100.0)
SELECT metric_name, CAST(current_value AS DOUBLE) AS current_value, CAST(target_value AS DOUBLE) AS target_value,
       CASE WHEN current_value <= target_value THEN 'MET'
            WHEN current_value <= target_value * 1.1 THEN 'NEAR_MISS' ELSE 'FAILED' END AS status,
       round(100.0 * current_value / target_value, 2) AS achievement_pct
FROM m
