-- Mean cost, price and margin and product count per catalogue category.
-- with: clean_products
SELECT category, avg(CAST(unit_cost_kes AS DOUBLE)) AS avg_cost, avg(CAST(retail_price_kes AS DOUBLE)) AS avg_price,
       avg(CAST(margin_percentage AS DOUBLE)) AS avg_margin, count(*) AS product_count
FROM clean_products GROUP BY category
