-- Remediation items for the scorecard checks that fire, ranked by severity then impact.
-- with: f
WITH items AS (
  SELECT 1 AS finding_id, 'Merge customers listed more than once' AS action_item, 'CRITICAL' AS severity, f1 AS fired FROM f
  UNION ALL SELECT 2, 'Ask customers for missing phone numbers and emails', 'HIGH', f2 FROM f
  UNION ALL SELECT 3, 'Correct sale lines with amounts below zero', 'CRITICAL', f3 FROM f
  UNION ALL SELECT 4, 'Repair sale dates that can''t be read', 'HIGH', f4 FROM f
  UNION ALL SELECT 5, 'Survey sites whose position is missing or off the map', 'MEDIUM', f5 FROM f),
s AS (
  SELECT finding_id, action_item, severity,
         CASE severity WHEN 'CRITICAL' THEN 100 WHEN 'HIGH' THEN 80 WHEN 'MEDIUM' THEN 60 ELSE 40 END AS impact_score,
         CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 ELSE 4 END AS sev_order
  FROM items WHERE fired)
SELECT CAST(row_number() OVER (ORDER BY sev_order, impact_score DESC, finding_id) AS INTEGER) AS priority_rank,
       CAST(finding_id AS INTEGER) AS finding_id, action_item, severity, CAST(impact_score AS INTEGER) AS impact_score
FROM s
