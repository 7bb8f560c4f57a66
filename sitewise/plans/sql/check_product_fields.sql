-- Missing product fields on raw sale lines, with category variety.
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE product_id IS NULL OR regexp_replace(product_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_product_id,
         count(*) FILTER (WHERE product_name IS NULL OR regexp_replace(product_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_product_name,
         count(*) FILTER (WHERE category IS NULL OR regexp_replace(category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS missing_category,
         count(DISTINCT category) AS distinct_categories,
         count(DISTINCT subcategory) AS distinct_subcategories
  FROM pos)
SELECT missing_product_id, missing_product_name, missing_category, distinct_categories,
       distinct_subcategories,
       CASE WHEN missing_product_name > 0.05 * n THEN 'HIGH' ELSE 'LOW' END AS severity
FROM c
