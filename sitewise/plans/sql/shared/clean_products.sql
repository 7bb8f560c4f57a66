clean_products AS (
  SELECT trim(coalesce(product_id, 'UNKNOWN')) AS product_id,
         trim(coalesce(product_name, 'Unknown')) AS product_name,
         trim(coalesce(category, 'General')) AS category,
         trim(coalesce(subcategory, 'General')) AS subcategory,
         trim(coalesce(brand, 'Generic')) AS brand,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(unit_cost_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(unit_cost_kes, '[ \r\n]', '', 'g') AS DECIMAL(38,10)) END, 0), 0), 9999999999999999.99) AS DECIMAL(18,2)) AS unit_cost_kes,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(retail_price_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(retail_price_kes, '[ \r\n]', '', 'g') AS DECIMAL(38,10)) END, 0), 0), 9999999999999999.99) AS DECIMAL(18,2)) AS retail_price_kes,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(margin_percentage, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(margin_percentage, '[ \r\n]', '', 'g') AS DECIMAL(10,4)) END, 0), -999.99), 999.99) AS DECIMAL(5,2)) AS margin_percentage,
         CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(stock_level, '[ \r\n]', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(stock_level, '[ \r\n]', '', 'g') AS BIGINT) END, 0), 0), 2147483647) AS INTEGER) AS stock_level
  FROM products)
