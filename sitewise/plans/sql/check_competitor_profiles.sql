-- Missing (null or blank) fields in rival chain profiles.
WITH c AS (
  SELECT count(*) FILTER (WHERE competitor_name IS NULL OR regexp_replace(competitor_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_name,
         count(*) FILTER (WHERE competitor_type IS NULL OR regexp_replace(competitor_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_type,
         count(*) FILTER (WHERE total_stores IS NULL OR regexp_replace(total_stores, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_store_count,
         count(*) FILTER (WHERE estimated_market_share IS NULL OR regexp_replace(estimated_market_share, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_market_share
  FROM competitors)
SELECT *, CASE WHEN missing_name > 0 OR missing_type > 0 THEN 'MEDIUM' ELSE 'LOW' END AS severity FROM c
