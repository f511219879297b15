-- cascade_delete_products: reference result in DuckDB SQL over the shop tables registered as views.
WITH dp AS (SELECT product_id FROM products WHERE product_id % 100 = 0)
SELECT 'products' AS table_name, product_id AS row_id FROM dp
UNION ALL SELECT DISTINCT 'order_items', order_item_id FROM order_items WHERE product_id IN (SELECT product_id FROM dp)
UNION ALL SELECT 'product_categories', product_category_id FROM product_categories
          WHERE product_id IN (SELECT product_id FROM dp)
