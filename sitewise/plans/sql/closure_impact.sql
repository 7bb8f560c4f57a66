-- For each store that closes alone, the revenue that other stores take over, and the part that is lost.
-- with: clean_pos
WITH spend AS (
  SELECT store_id, customer_id, CAST(sum(final_price_kes) AS DOUBLE) AS spend FROM clean_pos
  WHERE customer_id <> 'ANONYMOUS' GROUP BY ALL),
pairs AS (
  SELECT a.store_id AS closing, b.store_id AS receiving, a.customer_id, a.spend,
         b.spend / sum(b.spend) OVER (PARTITION BY a.store_id, a.customer_id) AS part
  FROM spend a JOIN spend b ON a.customer_id = b.customer_id AND a.store_id <> b.store_id AND b.spend > 0),
whole AS (SELECT store_id, CAST(sum(final_price_kes) AS DOUBLE) AS revenue FROM clean_pos GROUP BY store_id),
moved AS (SELECT closing, receiving, count(*) AS customers, sum(spend * part) AS moved FROM pairs GROUP BY ALL),
lost AS (
  SELECT w.store_id AS closing, CAST(NULL AS VARCHAR) AS receiving,
         (SELECT count(*) FROM spend s WHERE s.store_id = w.store_id
          AND NOT EXISTS (SELECT 1 FROM spend o WHERE o.customer_id = s.customer_id AND o.store_id <> s.store_id AND o.spend > 0)) AS customers,
         round(w.revenue - coalesce((SELECT sum(moved) FROM moved m WHERE m.closing = w.store_id), 0), 2) AS moved
  FROM whole w)
SELECT closing AS closing_store_id, receiving AS receiving_store_id, customers, moved AS moved_revenue_kes,
       moved / nullif(revenue, 0) AS revenue_share
FROM (SELECT * FROM moved UNION ALL SELECT * FROM lost) JOIN whole ON store_id = closing
