-- Missing, future and inconsistent customer dates (first ten characters, ISO or US layout).
WITH d AS (
  SELECT coalesce(try_strptime(substr(regexp_replace(registration_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%Y-%m-%d'),
                  try_strptime(substr(regexp_replace(registration_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%m/%d/%Y'))::DATE AS reg,
         coalesce(try_strptime(substr(regexp_replace(last_purchase_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%Y-%m-%d'),
                  try_strptime(substr(regexp_replace(last_purchase_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%m/%d/%Y'))::DATE AS lp
  FROM crm),
c AS (
  SELECT count(*) FILTER (WHERE reg IS NULL) AS missing_registration,
         count(*) FILTER (WHERE lp IS NULL) AS missing_last_purchase,
         count(*) FILTER (WHERE reg > DATE '2025-12-31') AS future_registration,
         count(*) FILTER (WHERE lp < reg) AS purchase_before_registration,
         count(*) FILTER (WHERE reg < DATE '2020-01-01' OR reg > DATE '2025-12-31') AS registration_out_of_range
  FROM d)
SELECT *, CASE WHEN registration_out_of_range > 0 THEN 'HIGH' ELSE 'LOW' END AS severity FROM c
