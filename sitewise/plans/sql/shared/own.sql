own AS (
SELECT lower(trim(county)) AS ckey, count(DISTINCT store_id) AS own_stores FROM stores GROUP BY 1)
