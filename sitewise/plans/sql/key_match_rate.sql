-- Distinct child keys found in their parent table, per relation.
WITH rel AS (
  SELECT 'pos.staff_id -> hr.employee_id' AS relation, k, EXISTS (SELECT 1 FROM hr WHERE hr.employee_id = k) AS hit, 95.0 AS target_pct
  FROM (SELECT DISTINCT staff_id AS k FROM pos WHERE staff_id IS NOT NULL)
  UNION ALL
  SELECT 'pos.product_id -> products.product_id', k, EXISTS (SELECT 1 FROM products p WHERE p.product_id = k), 98.0
  FROM (SELECT DISTINCT product_id AS k FROM pos WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'employee_shifts.employee_id -> hr.employee_id', k, EXISTS (SELECT 1 FROM hr WHERE hr.employee_id = k), 95.0
  FROM (SELECT DISTINCT employee_id AS k FROM employee_shifts WHERE employee_id IS NOT NULL)
  UNION ALL
  SELECT 'employee_shifts.store_id -> stores.store_id', k, EXISTS (SELECT 1 FROM stores s WHERE s.store_id = k), 95.0
  FROM (SELECT DISTINCT store_id AS k FROM employee_shifts WHERE store_id IS NOT NULL))
SELECT relation, count(*) AS distinct_keys, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE NOT hit) AS unmatched,
       100.0 * count(*) FILTER (WHERE hit) / count(*) AS match_pct, any_value(target_pct)::DOUBLE AS target_pct,
       100.0 * count(*) FILTER (WHERE hit) / count(*) > any_value(target_pct) AS meets_target
FROM rel GROUP BY relation
