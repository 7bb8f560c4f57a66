-- Keys repeated without a copy marker, per raw table.
WITH k AS (
  SELECT 'hr' AS table_name, 'employee_id' AS key_column, employee_id AS k FROM hr
  UNION ALL SELECT 'crm', 'customer_id', customer_id FROM crm
  UNION ALL SELECT 'pos', 'line_item_id', line_item_id FROM pos),
g AS (
  SELECT table_name, key_column, k, count(*) AS n FROM k
  WHERE k IS NOT NULL AND strpos(upper(k), 'DUP') = 0
  GROUP BY ALL)
SELECT t.table_name, t.key_column,
       count(g.k) FILTER (WHERE g.n > 1) AS repeated_keys,
       coalesce(sum(g.n - 1) FILTER (WHERE g.n > 1), 0)::BIGINT AS excess_rows
FROM (VALUES ('hr', 'employee_id'), ('crm', 'customer_id'), ('pos', 'line_item_id')) t(table_name, key_column)
LEFT JOIN g USING (table_name, key_column)
GROUP BY ALL
