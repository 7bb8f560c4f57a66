people AS (
  SELECT * FROM (
    SELECT customer_id, county AS primary_county, customer_segment, preferred_store_format,
           CAST(coalesce(try_strptime(substr(regexp_replace(registration_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%Y-%m-%d'), try_strptime(substr(regexp_replace(registration_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%m/%d/%Y')) AS DATE) AS registration_date,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(lifetime_value_kes, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(lifetime_value_kes, '[ \r\n]', '', 'g') AS DECIMAL(18,2)) END, 0) AS lifetime_value_kes,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(purchase_frequency_monthly, '[ \r\n]', '', 'g'), '[+-]?[0-9]+')
                         THEN TRY_CAST(regexp_replace(purchase_frequency_monthly, '[ \r\n]', '', 'g') AS INTEGER) END, 0) AS purchase_frequency_monthly,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(feedback_score, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(feedback_score, '[ \r\n]', '', 'g') AS DECIMAL(3,1)) END, 0) AS feedback_score,
           row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
             gender NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, county NULLS FIRST, area NULLS FIRST,
             customer_segment NULLS FIRST, registration_date NULLS FIRST, customer_status NULLS FIRST,
             last_purchase_date NULLS FIRST, purchase_frequency_monthly NULLS FIRST,
             avg_transaction_value_kes NULLS FIRST, lifetime_value_kes NULLS FIRST,
             preferred_store_format NULLS FIRST, communication_preferences NULLS FIRST,
             feedback_score NULLS FIRST, data_source NULLS FIRST, extracted_date NULLS FIRST,
             record_version NULLS FIRST) AS rn
    FROM crm WHERE customer_id IS NOT NULL AND NOT ends_with(upper(customer_id), 'DUP'))
  WHERE rn = 1),
sales AS (
  SELECT customer_id, count(DISTINCT transaction_id) AS total_transactions,
         sum(final_price_kes) AS total_spend, count(*) AS n,
         CAST(sum(CAST(final_price_kes * 100 AS HUGEINT)) AS HUGEINT) AS spend_cents,
         max(transaction_date) AS last_purchase,
         count(*) FILTER (WHERE payment_method = 'M-Pesa') AS n_mpesa,
         count(*) FILTER (WHERE payment_method = 'Cash') AS n_cash,
         count(*) FILTER (WHERE payment_method = 'Card') AS n_card,
         count(*) FILTER (WHERE discount_kes > 0) AS n_disc
  FROM clean_pos WHERE customer_id IS NOT NULL AND customer_id <> 'ANONYMOUS'
  GROUP BY customer_id),
joined AS (
  SELECT s.*, p.* EXCLUDE (customer_id, rn), date_diff('day', s.last_purchase, DATE '2025-12-31') AS days
  FROM sales s JOIN people p USING (customer_id)),
tiles AS (
  SELECT *, ntile(5) OVER (ORDER BY days ASC, customer_id ASC) AS r,
            ntile(5) OVER (ORDER BY total_transactions DESC, customer_id ASC) AS f,
            ntile(5) OVER (ORDER BY total_spend DESC, customer_id ASC) AS m
  FROM joined),
customer_value AS (
  SELECT customer_id, primary_county, customer_segment, preferred_store_format, registration_date,
         CAST(total_spend AS DECIMAL(18,2)) AS total_spend_kes,
         -- mean line value rounded half up to 6 places, then to 2 (as a decimal mean is rounded)
         CAST((((2 * spend_cents * 10000 + n) // (2 * n)) + 5000) // 10000 AS DECIMAL(38,0)) / 100 AS avg_cents_value,
         lifetime_value_kes, CAST(total_transactions AS INTEGER) AS total_transactions,
         CAST(purchase_frequency_monthly AS DECIMAL(10,2)) AS purchase_frequency_monthly,
         CAST(days AS INTEGER) AS days_since_last_purchase,
         CAST(12 * (2025 - year(registration_date)) + (12 - month(registration_date)) AS INTEGER) AS customer_tenure_months,
         CAST(feedback_score AS DECIMAL(5,2)) AS feedback_score,
         CAST((200 * n_mpesa + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS mpesa_value,
         CAST((200 * n_cash + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS cash_value,
         CAST((200 * n_card + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS card_value,
         CAST(r AS INTEGER) AS recency_score, CAST(f AS INTEGER) AS frequency_score, CAST(m AS INTEGER) AS monetary_score,
         CAST(6 * r + 6 * f + 8 * m AS DECIMAL(5,2)) AS customer_value_score,
         CASE WHEN r + f + m >= 13 THEN 'Platinum' WHEN r + f + m >= 10 THEN 'Gold'
              WHEN r + f + m >= 7 THEN 'Silver' ELSE 'Bronze' END AS value_tier,
         days > 90 AS churn_risk_flag, m >= 4 AND f >= 4 AS high_value_flag,
         n_disc * 2 > n AS discount_sensitive_flag, r + f + m >= 10 AS premium_customer_flag
  FROM tiles)
