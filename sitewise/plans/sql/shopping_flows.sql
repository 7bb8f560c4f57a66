-- What the customers of each town spend in the stores of each county, with the share of the town's spending.
-- with: clean_pos, clean_crm
WITH flows AS (
  SELECT nullif(lower(trim(c.county, ' ')), '') AS home_county, nullif(lower(trim(c.area, ' ')), '') AS home_town,
         nullif(lower(trim(p.store_county, ' ')), '') AS store_county,
         count(DISTINCT CASE WHEN p.customer_id <> 'ANONYMOUS' THEN p.customer_id END) AS customers,
         count(DISTINCT p.transaction_id) AS transactions, CAST(sum(p.final_price_kes) AS DECIMAL(18,2)) AS revenue_kes
  FROM clean_pos p LEFT JOIN clean_crm c ON c.customer_id = p.customer_id AND p.customer_id <> 'ANONYMOUS'
  GROUP BY ALL)
SELECT *, CAST(revenue_kes AS DOUBLE) / nullif(CAST(sum(revenue_kes) OVER (PARTITION BY home_county, home_town) AS DOUBLE), 0) AS town_share
FROM flows
