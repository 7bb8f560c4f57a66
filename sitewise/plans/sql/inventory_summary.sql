-- Catalogue-wide mean stock, variety and inventory value (source figure and exact).
-- with: clean_products
SELECT avg(CAST(stock_level AS DOUBLE)) AS avg_stock, count(DISTINCT category) AS categories,
       count(DISTINCT subcategory) AS subcategories, count(DISTINCT brand) AS brands,
       sum(CAST(stock_level AS DOUBLE)) * avg(CAST(retail_price_kes AS DOUBLE)) AS inventory_value,
       CAST(sum(CAST(stock_level AS DECIMAL(20,0)) * retail_price_kes) AS DECIMAL(38,2)) AS exact_inventory_value
FROM clean_products
