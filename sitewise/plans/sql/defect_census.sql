-- One-row census of planted defects in the raw sale lines.
WITH c AS (
  SELECT count(*) AS lines,
         count(*) FILTER (WHERE staff_id IS NULL OR regexp_replace(staff_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_staff,
         count(*) FILTER (WHERE customer_id IS NULL OR regexp_replace(customer_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_customer,
         count(*) FILTER (WHERE transaction_date IS NULL OR regexp_replace(transaction_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_date,
         count(*) FILTER (WHERE shift IS NULL OR shift NOT IN ('Morning', 'Afternoon', 'Evening', 'Night')) AS invalid_shift,
         count(*) FILTER (WHERE regexp_full_match(regexp_replace(quantity, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                          AND CAST(regexp_replace(quantity, '[ \r\n]', '', 'g') AS DOUBLE) < 0) AS negative_quantity,
         count(*) FILTER (WHERE starts_with(product_id, 'FAKE-PROD-')) AS fake_products
  FROM pos)
SELECT *, 100.0 * (lines - invalid_shift) / NULLIF(lines, 0) AS valid_shift_pct,
       100.0 * (lines - invalid_shift) / NULLIF(lines, 0) > 95 AS meets_target
FROM c
