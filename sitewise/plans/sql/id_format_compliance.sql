-- Share of non-null sale-line staff ids in the staff id format.
SELECT count(*) AS ids_checked,
       count(*) FILTER (WHERE regexp_full_match(staff_id, '[A-Z]{2,3}-[0-9]{4}-[A-Z]{3}-[0-9]{4}')) AS compliant,
       100.0 * count(*) FILTER (WHERE regexp_full_match(staff_id, '[A-Z]{2,3}-[0-9]{4}-[A-Z]{3}-[0-9]{4}'))
             / NULLIF(count(*), 0) AS compliance_pct
FROM pos
WHERE staff_id IS NOT NULL
