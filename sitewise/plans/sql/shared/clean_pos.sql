clean_pos AS (
  WITH f AS (
    SELECT *, max(transaction_date) OVER (PARTITION BY transaction_id) AS max_date,
           row_number() OVER (PARTITION BY line_item_id ORDER BY
             transaction_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST, store_id ASC NULLS FIRST,
             store_county ASC NULLS FIRST, store_format ASC NULLS FIRST, customer_id ASC NULLS FIRST,
             product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
             subcategory ASC NULLS FIRST, unit_price_kes ASC NULLS FIRST, quantity ASC NULLS FIRST,
             total_price_kes ASC NULLS FIRST, discount_kes ASC NULLS FIRST, final_price_kes ASC NULLS FIRST,
             payment_method ASC NULLS FIRST, staff_id ASC NULLS FIRST, shift ASC NULLS FIRST,
             data_source ASC NULLS FIRST, extracted_timestamp ASC NULLS FIRST) AS rn
    FROM pos),
  k AS (SELECT *, substr(customer_id, 1, 15) AS cust15 FROM f WHERE rn = 1),
  c AS (SELECT *, coalesce(cust15, lag(cust15) OVER w, lead(cust15) OVER w) AS cust
        FROM k WINDOW w AS (PARTITION BY transaction_id ORDER BY line_item_id))
  SELECT transaction_id,
         coalesce(try_strptime(trim(coalesce(transaction_date, max_date)), '%Y-%m-%d %H:%M:%S'),
                  TIMESTAMP '2023-01-01 07:00:00') AS transaction_ts,
         CAST(coalesce(try_strptime(trim(coalesce(transaction_date, max_date)), '%Y-%m-%d %H:%M:%S'),
                       TIMESTAMP '2023-01-01 07:00:00') AS DATE) AS transaction_date,
         store_id, store_county, store_format, cust AS customer_id, line_item_id, product_id,
         category, subcategory, product_name,
         CAST(trim(unit_price_kes) AS DECIMAL(18,2)) AS unit_price_kes,
         abs(CAST(trim(quantity) AS INTEGER)) AS quantity,
         CAST(trim(total_price_kes) AS DECIMAL(18,2)) AS total_price_kes,
         CAST(trim(discount_kes) AS DECIMAL(18,2)) AS discount_kes,
         CAST(trim(final_price_kes) AS DECIMAL(18,2)) AS final_price_kes,
         payment_method, staff_id, shift
  FROM c)
