ident AS (
SELECT * FROM clean_pos WHERE customer_id IS NOT NULL AND customer_id <> 'ANONYMOUS'),
pairs AS (
  SELECT store_id, customer_id, count(*) AS lines, CAST(sum(CAST(final_price_kes * 100 AS HUGEINT)) AS HUGEINT) AS rev_cents,
         sum(quantity) AS units, max(transaction_date) AS last_date
  FROM ident GROUP BY store_id, customer_id),
pairs_cv AS (
  SELECT p.*, CAST(c.customer_value_score * 100 AS HUGEINT) AS score_cents,
         CASE WHEN c.premium_customer_flag THEN 1 ELSE 0 END AS premium, c.customer_id IS NOT NULL AS has_cv
  FROM pairs p LEFT JOIN customer_value c USING (customer_id)),
per_store AS (
  SELECT store_id, sum(lines) AS lines, CAST(sum(rev_cents) AS HUGEINT) AS rev_cents, sum(units) AS units,
         count(*) AS unique_customers, max(last_date) AS last_transaction_date,
         CAST(sum(CASE WHEN has_cv THEN lines * score_cents END) AS HUGEINT) AS cv_cents,
         sum(CASE WHEN has_cv THEN lines END) AS cv_lines,
         sum(CASE WHEN has_cv THEN lines * premium END) AS prem_lines
  FROM pairs_cv GROUP BY store_id),
per_store_all AS (
  SELECT store_id, min(transaction_date) AS first_sale,
         count(DISTINCT CASE WHEN customer_id IS NOT NULL AND customer_id <> 'ANONYMOUS' THEN transaction_id END) AS total_transactions
  FROM clean_pos GROUP BY store_id),
rival_sizes AS (
  SELECT CASE WHEN trim(coalesce(county, '')) = '' THEN 'unknown' ELSE lower(trim(county)) END AS ckey,
         count(*) AS rival_stores,
         CAST(trunc(sum(CASE WHEN CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END < 0 THEN 0
                             WHEN CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END > 10000 THEN coalesce(CASE WHEN regexp_full_match(substr(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 3), '[+-]?[0-9]+')
                                                                    THEN TRY_CAST(substr(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 3) AS INTEGER) END, 0)
                             ELSE CASE WHEN regexp_full_match(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(store_size_sqm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END END)::DOUBLE / count(*)) AS BIGINT) AS rival_mean_size
  FROM competitor_stores WHERE store_id IS NOT NULL AND strpos(upper(store_id), 'DUP') = 0 GROUP BY 1),
s0 AS (
  SELECT p.*, a.first_sale, a.total_transactions, s.store_name, s.county, s.format AS store_format,
         CAST(trim(s.size_sqm) AS INTEGER) AS size_sqm, lower(trim(s.county)) AS ckey,
         coalesce(r.rival_stores, 0) AS rivals, r.rival_mean_size
  FROM per_store p JOIN per_store_all a USING (store_id) JOIN stores s USING (store_id)
  LEFT JOIN rival_sizes r ON r.ckey = lower(trim(s.county))),
s1 AS (
  SELECT *,
         CASE WHEN size_sqm = 0 THEN 0 ELSE ((2 * (rev_cents) * 10000 + (size_sqm)) // (2 * (size_sqm))) END AS rps_u,
         -- county mean revenue, half up to 6 places, in 1e-6 units
         (2 * sum(rev_cents) OVER (PARTITION BY ckey) * 10000 + count(*) OVER (PARTITION BY ckey))
           // (2 * count(*) OVER (PARTITION BY ckey)) AS county_avg_u
  FROM s0),
s2 AS (
  SELECT *, quantile_cont(CASE WHEN rps_u > 0 THEN rps_u / 1e6 END, 0.9) OVER () AS p90,
         -- revenue / county mean, half up to 6 places, as 1e-6 units minus 1 (so vs = v_u / 1e4)
         ((2 * rev_cents * 10000000000 + county_avg_u) // (2 * county_avg_u)) - 1000000 AS v_u
  FROM s1),
store_performance AS (
  SELECT store_id, store_name, county, store_format, size_sqm, first_sale - INTERVAL 2 DAY AS opening_date,
         CAST(total_transactions AS INTEGER) AS total_transactions,
         CAST(rev_cents AS DECIMAL(38,0)) * 0.01 AS total_revenue_kes,
         CAST(((((2 * (rev_cents) * 10000 + (lines)) // (2 * (lines)))) + 5000) // 10000 AS DECIMAL(38,0)) * 0.01 AS avg_transaction_value,
         CAST(unique_customers AS INTEGER) AS unique_customers, last_transaction_date,
         CAST(date_diff('day', last_transaction_date, DATE '2025-12-31') AS INTEGER) AS days_since_last_sale,
         CAST((rps_u + 5000) // 10000 AS DECIMAL(38,0)) * 0.01 AS revenue_per_sqm,
         CAST(((CASE WHEN unique_customers = 0 THEN 0 ELSE ((2 * (rev_cents) * 10000 + (unique_customers)) // (2 * (unique_customers))) END) + 5000) // 10000
              AS DECIMAL(38,0)) * 0.01 AS revenue_per_customer,
         CAST(CAST(CASE WHEN total_transactions = 0 THEN 0.0 ELSE units::DOUBLE / total_transactions END AS VARCHAR) AS DECIMAL(10,2)) AS avg_items_per_transaction,
         CAST(((2 * cv_cents * 10000 + cv_lines) // (2 * cv_lines) + 5000) // 10000 AS DECIMAL(38,0)) * 0.01 AS avg_customer_value,
         CAST(CAST(prem_lines::DOUBLE / cv_lines AS VARCHAR) AS DECIMAL(5,2)) AS premium_customer_ratio,
         CAST(rivals AS INTEGER) AS competitors_in_county, CAST(rival_mean_size AS DECIMAL(10,2)) AS avg_competitor_size,
         CASE WHEN rev_cents > 100000000 THEN 'High' WHEN rev_cents > 50000000 THEN 'Medium' ELSE 'Low' END AS revenue_tier,
         CAST(sign(v_u) * ((abs(v_u) + 50) // 100) AS DECIMAL(38,0)) * 0.01 AS vs_county_average,
         CAST(CAST(least(greatest(100.0 * (rps_u / 1e6) / p90, 0.0), 100.0) AS VARCHAR) AS DECIMAL(5,2)) AS efficiency_score,
         coalesce(v_u < -200000, false) AS underperforming_flag,
         coalesce(rivals > 3 AND v_u < -100000, false) AS cannibalization_risk,
         coalesce(date_diff('day', last_transaction_date, DATE '2025-12-31') > 30 OR unique_customers < 10, false) AS at_risk_flag
  FROM s2),
sp AS (
SELECT store_id, store_name, county, store_format, size_sqm, CAST(opening_date AS DATE) AS opening_date, total_transactions, CAST(total_revenue_kes AS DECIMAL(18,2)) AS total_revenue_kes, CAST(avg_transaction_value AS DECIMAL(18,2)) AS avg_transaction_value, unique_customers, last_transaction_date, days_since_last_sale, CAST(revenue_per_sqm AS DECIMAL(18,2)) AS revenue_per_sqm, CAST(revenue_per_customer AS DECIMAL(18,2)) AS revenue_per_customer, avg_items_per_transaction, CAST(avg_customer_value AS DECIMAL(5,2)) AS avg_customer_value, premium_customer_ratio, competitors_in_county, avg_competitor_size, revenue_tier, CAST(vs_county_average AS DECIMAL(10,2)) AS vs_county_average, efficiency_score, underperforming_flag, cannibalization_risk, at_risk_flag FROM store_performance)
