f AS (
  SELECT (SELECT count(*) - count(DISTINCT customer_id) FROM crm) > 0 AS f1,
         (SELECT count(*) FILTER (WHERE email IS NULL) > 0.30 * count(*) FROM crm) AS f2,
         (SELECT count(*) FILTER (WHERE regexp_full_match(regexp_replace(final_price_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                   AND CAST(regexp_replace(final_price_kes, '[ \r\n]', '', 'g') AS DOUBLE) < 0) > 0 FROM pos) AS f3,
         (SELECT count(*) FILTER (WHERE try_strptime(substr(regexp_replace(transaction_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%Y-%m-%d') IS NULL) > 0
          FROM pos) AS f4,
         (SELECT count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) > 0 FROM gis_locations) AS f5)
