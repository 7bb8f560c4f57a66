-- Distinct shift-hour strings classed as range, numeric or other.
SELECT shift_hours,
       CASE WHEN regexp_full_match(regexp_replace(shift_hours, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}') THEN 'range'
            WHEN regexp_full_match(regexp_replace(shift_hours, '[ \r\n]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'numeric'
            ELSE 'other' END AS format_class,
       count(*) AS rows
FROM hr GROUP BY shift_hours
