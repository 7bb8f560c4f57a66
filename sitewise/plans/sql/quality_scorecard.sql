-- Overall quality status from five weighted checks on the raw extracts.
-- with: f
WITH checks AS (
  SELECT CASE WHEN f1 THEN 'CRITICAL' ELSE 'LOW' END AS sev, 1 AS w FROM f
  UNION ALL SELECT CASE WHEN f2 THEN 'HIGH' ELSE 'LOW' END, 2 FROM f
  UNION ALL SELECT CASE WHEN f3 THEN 'CRITICAL' ELSE 'LOW' END, 3 FROM f
  UNION ALL SELECT CASE WHEN f4 THEN 'HIGH' ELSE 'LOW' END, 2 FROM f
  UNION ALL SELECT CASE WHEN f5 THEN 'MEDIUM' ELSE 'LOW' END, 1 FROM f),
a AS (
  SELECT sum(CASE WHEN sev = 'CRITICAL' THEN w ELSE 0 END) AS cw,
         sum(CASE WHEN sev = 'HIGH' THEN w ELSE 0 END) AS hw,
         sum(CASE WHEN sev = 'MEDIUM' THEN w ELSE 0 END) AS mw,
         count(*) AS total_checks,
         count(*) FILTER (WHERE sev = 'CRITICAL') AS critical_issues,
         count(*) FILTER (WHERE sev = 'HIGH') AS high_issues,
         count(*) FILTER (WHERE sev = 'MEDIUM') AS medium_issues,
         count(*) FILTER (WHERE sev = 'LOW') AS low_issues
  FROM checks)
SELECT 'OVERALL' AS assessment,
       CASE WHEN cw > 0 THEN 'CRITICAL' WHEN hw > 3 THEN 'HIGH' WHEN mw > 5 THEN 'MEDIUM' ELSE 'GOOD' END
         AS overall_quality_status,
       total_checks, critical_issues, high_issues, medium_issues, low_issues
FROM a
