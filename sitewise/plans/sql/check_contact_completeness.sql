-- Missing (null or blank) email, phone and county among raw customer records.
WITH c AS (
  SELECT count(*) AS total_records,
         count(*) FILTER (WHERE email IS NULL OR regexp_replace(email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_email,
         count(*) FILTER (WHERE phone IS NULL OR regexp_replace(phone, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_phone,
         count(*) FILTER (WHERE county IS NULL OR regexp_replace(county, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_county
  FROM crm)
SELECT total_records,
       missing_email, 100.0 * missing_email / NULLIF(total_records, 0) AS missing_email_pct,
       missing_phone, 100.0 * missing_phone / NULLIF(total_records, 0) AS missing_phone_pct,
       missing_county, 100.0 * missing_county / NULLIF(total_records, 0) AS missing_county_pct,
       CASE WHEN 100.0 * missing_email / NULLIF(total_records, 0) > 30 THEN 'HIGH'
            WHEN 100.0 * missing_email / NULLIF(total_records, 0) > 10 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity
FROM c
