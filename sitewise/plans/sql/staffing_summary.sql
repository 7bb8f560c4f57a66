-- Head-office headcount and per-store staff, managers and the remainder as cashiers.
WITH clean_hr AS (
  SELECT * FROM (
    SELECT employee_id, trim(coalesce(job_title, '')) AS job_title, trim(coalesce(store_id, '')) AS store_id,
           row_number() OVER (PARTITION BY employee_id ORDER BY
             greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(record_version, '[ \r\n]', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(record_version, '[ \r\n]', '', 'g') AS BIGINT) END, 1), 1) DESC,
             employee_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST,
             county NULLS FIRST, town NULLS FIRST, hiredate NULLS FIRST, department NULLS FIRST,
             job_title NULLS FIRST, education_level NULLS FIRST, salary NULLS FIRST,
             performance_rating NULLS FIRST, overtime NULLS FIRST, store_id NULLS FIRST, shift NULLS FIRST,
             shift_hours NULLS FIRST, birthdate NULLS FIRST, termdate NULLS FIRST, data_source NULLS FIRST,
             extracted_date NULLS FIRST, record_version NULLS FIRST) AS rn
    FROM hr
    WHERE employee_id IS NOT NULL AND strpos(upper(employee_id), 'DUP') = 0)
  WHERE rn = 1),
g AS (
  SELECT CASE WHEN store_id = '' THEN 'HQ' ELSE store_id END AS store_id, count(*) AS staff,
         count(*) FILTER (WHERE job_title = 'Store Manager') AS m
  FROM clean_hr GROUP BY 1)
SELECT store_id, staff, CASE WHEN store_id = 'HQ' THEN 0 ELSE m END::BIGINT AS managers,
       CASE WHEN store_id = 'HQ' THEN 0 ELSE staff - m END::BIGINT AS cashiers
FROM g
