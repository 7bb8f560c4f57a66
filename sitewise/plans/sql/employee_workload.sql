-- Shifts, hours and overtime per employee (marked copies and rows without an employee left out).
WITH v AS (
  SELECT employee_id,
         CASE WHEN regexp_full_match(regexp_replace(hours_worked, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(hours_worked, '[ \r\n]', '', 'g') AS DOUBLE) END AS h,
         CASE WHEN regexp_full_match(regexp_replace(overtime_hours, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(regexp_replace(overtime_hours, '[ \r\n]', '', 'g') AS DOUBLE) END AS o
  FROM employee_shifts
  WHERE strpos(upper(coalesce(shift_id, '')), 'DUP') = 0 AND employee_id IS NOT NULL),
g AS (SELECT employee_id, count(*) AS shifts, sum(h) AS total_hours, sum(o) AS total_overtime
      FROM v GROUP BY employee_id)
SELECT *, CAST(row_number() OVER (ORDER BY total_hours DESC NULLS LAST, employee_id) AS INTEGER) AS busy_rank
FROM g
