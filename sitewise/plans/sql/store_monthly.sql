-- Monthly sales per own store over repaired sale lines (anonymous lines included).
-- with: clean_pos
SELECT p.store_id, s.store_name, s.format, s.county,
       CAST(year(p.transaction_date) AS INTEGER) AS year, CAST(month(p.transaction_date) AS INTEGER) AS month,
       count(DISTINCT p.transaction_id) AS transactions,
       CAST(sum(p.final_price_kes) AS DECIMAL(18,2)) AS monthly_revenue,
       avg(CAST(p.final_price_kes AS DOUBLE)) AS avg_transaction_value,
       CAST(sum(p.quantity) AS BIGINT) AS units_sold,
       CAST(sum(p.final_price_kes) AS DOUBLE) / NULLIF(CAST(trim(s.size_sqm) AS INTEGER), 0) AS revenue_per_sqm
FROM clean_pos p JOIN stores s ON s.store_id = p.store_id
GROUP BY p.store_id, s.store_name, s.format, s.county, s.size_sqm, 5, 6
