-- Row count per raw table and the grand total.
WITH c AS (
  SELECT 'pos' AS table_name, count(*) AS row_count FROM pos
  UNION ALL SELECT 'crm', count(*) FROM crm
  UNION ALL SELECT 'stores', count(*) FROM stores
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'hr', count(*) FROM hr
  UNION ALL SELECT 'employee_shifts', count(*) FROM employee_shifts
  UNION ALL SELECT 'gis_counties', count(*) FROM gis_counties
  UNION ALL SELECT 'gis_locations', count(*) FROM gis_locations
  UNION ALL SELECT 'competitors', count(*) FROM competitors
  UNION ALL SELECT 'competitor_stores', count(*) FROM competitor_stores
  UNION ALL SELECT 'economic', count(*) FROM economic)
SELECT table_name, row_count FROM c
UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT FROM c
