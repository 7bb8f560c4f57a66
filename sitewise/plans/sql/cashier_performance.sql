-- Transactions, sales and modal shift per staff id, ranked by transactions.
-- with: clean_pos
WITH s AS (
  SELECT staff_id, count(DISTINCT transaction_id) AS transactions,
         CAST(sum(final_price_kes) AS DECIMAL(18,2)) AS total_sales
  FROM clean_pos WHERE staff_id IS NOT NULL GROUP BY staff_id),
m AS (
  SELECT staff_id, shift, row_number() OVER (PARTITION BY staff_id ORDER BY count(*) DESC, shift ASC NULLS FIRST) AS r
  FROM clean_pos WHERE staff_id IS NOT NULL GROUP BY staff_id, shift)
SELECT s.staff_id, s.transactions, s.total_sales, m.shift AS modal_shift,
       CAST(row_number() OVER (ORDER BY s.transactions DESC, s.staff_id) AS INTEGER) AS rank
FROM s JOIN m ON m.staff_id = s.staff_id AND m.r = 1
