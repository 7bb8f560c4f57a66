-- Sale lines whose (trimmed) store id is missing from the store list.
WITH o AS (
  SELECT regexp_replace(p.store_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS sid
  FROM pos p
  WHERE NOT EXISTS (SELECT 1 FROM stores s
                    WHERE s.store_id = regexp_replace(p.store_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))),
c AS (SELECT count(*) AS orphan_lines, count(DISTINCT sid) AS missing_store_ids FROM o)
SELECT orphan_lines, 100.0 * orphan_lines / NULLIF((SELECT count(*) FROM pos), 0) AS orphan_pct,
       missing_store_ids, CASE WHEN orphan_lines > 0 THEN 'HIGH' ELSE 'LOW' END AS severity
FROM c
