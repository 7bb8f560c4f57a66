-- Negative amounts, excess discounts and bad prices among raw sale lines.
WITH v AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(final_price_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(final_price_kes, '[ \r\n]', '', 'g') AS DOUBLE) END AS final,
         CASE WHEN regexp_full_match(regexp_replace(total_price_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(total_price_kes, '[ \r\n]', '', 'g') AS DOUBLE) END AS total,
         CASE WHEN regexp_full_match(regexp_replace(discount_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(discount_kes, '[ \r\n]', '', 'g') AS DOUBLE) END AS discount,
         CASE WHEN regexp_full_match(regexp_replace(unit_price_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(unit_price_kes, '[ \r\n]', '', 'g') AS DOUBLE) END AS unit,
         CASE WHEN regexp_full_match(regexp_replace(quantity, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(quantity, '[ \r\n]', '', 'g') AS DOUBLE) END AS qty,
         store_id, customer_id
  FROM pos),
c AS (
  SELECT count(*) FILTER (WHERE final < 0) AS negative_amounts,
         count(*) FILTER (WHERE discount > total) AS discount_exceeds_total,
         count(*) FILTER (WHERE unit <= 0) AS nonpositive_unit_price,
         count(*) FILTER (WHERE qty < 0) AS negative_quantities,
         avg(final) AS avg_final_price,
         count(DISTINCT store_id) AS distinct_stores,
         count(DISTINCT customer_id) AS distinct_customers
  FROM v)
SELECT *, CASE WHEN negative_amounts > 0 OR discount_exceeds_total > 0 THEN 'CRITICAL'
               WHEN nonpositive_unit_price > 0 THEN 'HIGH' ELSE 'LOW' END AS severity
FROM c
