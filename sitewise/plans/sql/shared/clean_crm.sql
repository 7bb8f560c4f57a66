clean_crm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, county, area, customer_segment, customer_status,
           CASE WHEN regexp_full_match(regexp_replace(purchase_frequency_monthly, '[ \r\n]', '', 'g'), '[+-]?[0-9]+')
                THEN coalesce(TRY_CAST(regexp_replace(purchase_frequency_monthly, '[ \r\n]', '', 'g') AS INTEGER), 0)
                ELSE 0 END AS purchase_frequency_monthly,
           CASE WHEN regexp_full_match(regexp_replace(lifetime_value_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN coalesce(TRY_CAST(regexp_replace(lifetime_value_kes, '[ \r\n]', '', 'g') AS DECIMAL(18,2)), 0)
                ELSE 0 END AS lifetime_value_kes,
           CASE WHEN regexp_full_match(regexp_replace(avg_transaction_value_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN coalesce(TRY_CAST(regexp_replace(avg_transaction_value_kes, '[ \r\n]', '', 'g') AS DECIMAL(18,2)), 0)
                ELSE 0 END AS avg_transaction_value_kes,
           row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
                              gender NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, county NULLS FIRST,
                              area NULLS FIRST, customer_segment NULLS FIRST, registration_date NULLS FIRST,
                              customer_status NULLS FIRST, last_purchase_date NULLS FIRST,
                              purchase_frequency_monthly NULLS FIRST, avg_transaction_value_kes NULLS FIRST,
                              lifetime_value_kes NULLS FIRST, preferred_store_format NULLS FIRST,
                              communication_preferences NULLS FIRST, feedback_score NULLS FIRST,
                              data_source NULLS FIRST, extracted_date NULLS FIRST, record_version NULLS FIRST) AS rn
    FROM crm
    WHERE customer_id IS NOT NULL AND NOT ends_with(upper(customer_id), 'DUP'))
  WHERE rn = 1)
