-- Invalid, too early and future sale dates with the parsed range.
WITH d AS (
  SELECT try_strptime(substr(regexp_replace(transaction_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE AS d
  FROM pos),
c AS (
  SELECT count(*) FILTER (WHERE d IS NULL) AS invalid,
         count(*) FILTER (WHERE d < DATE '2023-01-01') AS before_floor,
         count(*) FILTER (WHERE d > DATE '2025-12-31') AS future,
         count(*) FILTER (WHERE d >= DATE '2023-01-01' AND d <= DATE '2025-12-31') AS valid,
         min(d) AS min_date, max(d) AS max_date
  FROM d)
SELECT *, CASE WHEN invalid + before_floor + future > 0 THEN 'HIGH' ELSE 'LOW' END AS severity FROM c
