-- The ten products on the most repaired sale lines, with their catalogue names.
-- with: clean_products, clean_pos
WITH counts AS (
SELECT product_id, count(*) AS lines FROM clean_pos GROUP BY product_id),
top AS (
SELECT *, row_number() OVER (ORDER BY lines DESC, product_id) AS r FROM counts QUALIFY r <= 10),
names AS (
SELECT product_id, min(product_name) AS catalogue_name FROM clean_products GROUP BY product_id)
SELECT CAST(r AS INTEGER) AS rank, top.product_id, lines, names.catalogue_name
FROM top LEFT JOIN names USING (product_id)
