-- Per catalogue category, the share of products that ever sold.
-- with: clean_products
WITH sold AS (
SELECT DISTINCT product_id FROM pos)
SELECT category, count(DISTINCT p.product_id) AS catalogue_products,
       count(DISTINCT CASE WHEN s.product_id IS NOT NULL THEN p.product_id END) AS sold_products,
       100.0 * count(DISTINCT CASE WHEN s.product_id IS NOT NULL THEN p.product_id END) / NULLIF(count(DISTINCT p.product_id), 0) AS coverage_pct
FROM clean_products p LEFT JOIN sold s ON s.product_id = p.product_id GROUP BY category
