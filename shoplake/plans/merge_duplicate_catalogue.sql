-- merge_duplicate_catalogue: reference result in DuckDB SQL over the shop tables registered as views.
WITH p AS (
  SELECT product_id AS row_id, MIN(product_id) OVER (PARTITION BY lower(trim(name, ' ' || chr(9))), price) AS kept_id
  FROM products WHERE trim(name, ' ' || chr(9)) <> ''),
c AS (
  SELECT category_id AS row_id, MIN(category_id) OVER (PARTITION BY lower(trim(name, ' ' || chr(9)))) AS kept_id
  FROM categories WHERE trim(name, ' ' || chr(9)) <> ''),
l AS (
  SELECT product_category_id AS row_id,
         MIN(product_category_id) OVER (PARTITION BY coalesce(p.kept_id, product_id), coalesce(c.kept_id, category_id)) AS kept_id
  FROM product_categories LEFT JOIN p ON p.row_id = product_id LEFT JOIN c ON c.row_id = category_id)
SELECT 'products' AS table_name, row_id, kept_id FROM p WHERE row_id > kept_id
UNION ALL SELECT 'categories', row_id, kept_id FROM c WHERE row_id > kept_id
UNION ALL SELECT 'product_categories', row_id, kept_id FROM l WHERE row_id > kept_id
