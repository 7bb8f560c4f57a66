-- Sale lines and their share per hour of day over timestamps that parse.
WITH h AS (
  SELECT hour(try_strptime(regexp_replace(transaction_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS hour
  FROM pos),
v AS (SELECT hour FROM h WHERE hour IS NOT NULL)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS lines,
       100.0 * count(*) / (SELECT count(*) FROM v) AS percentage
FROM v GROUP BY hour
