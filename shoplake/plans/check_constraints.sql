-- check_constraints: reference result in DuckDB SQL over the shop tables registered as views.
SELECT DISTINCT * FROM (
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'primary_key' AS rule, customer_id AS row_id FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'primary_key' AS rule, product_id AS row_id FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'categories' AS table_name, 'category_id' AS column_name, 'primary_key' AS rule, category_id AS row_id FROM categories GROUP BY category_id HAVING count(*) > 1
UNION ALL SELECT 'product_categories' AS table_name, 'product_category_id' AS column_name, 'primary_key' AS rule, product_category_id AS row_id FROM product_categories GROUP BY product_category_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'primary_key' AS rule, order_id AS row_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'primary_key' AS rule, order_item_id AS row_id FROM order_items GROUP BY order_item_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'customer_id', 'foreign_key', order_id FROM shop_orders x WHERE NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL SELECT 'order_items', 'order_id', 'foreign_key', order_item_id FROM order_items x WHERE NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL SELECT 'order_items', 'product_id', 'foreign_key', order_item_id FROM order_items x WHERE NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL SELECT 'product_categories', 'product_id', 'foreign_key', product_category_id FROM product_categories x WHERE NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL SELECT 'product_categories', 'category_id', 'foreign_key', product_category_id FROM product_categories x WHERE NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = x.category_id)
UNION ALL SELECT 'order_items', 'product_name', 'not_null', order_item_id FROM order_items WHERE product_name IS NULL
UNION ALL SELECT 'shop_orders', 'order_status', 'not_null', order_id FROM shop_orders WHERE order_status IS NULL
UNION ALL SELECT 'customers', 'first_name', 'max_length', customer_id FROM customers WHERE length(first_name) > 50
UNION ALL SELECT 'customers', 'last_name', 'max_length', customer_id FROM customers WHERE length(last_name) > 50
UNION ALL SELECT 'products', 'name', 'max_length', product_id FROM products WHERE length(name) > 100
UNION ALL SELECT 'categories', 'name', 'max_length', category_id FROM categories WHERE length(name) > 100
UNION ALL SELECT 'order_items', 'product_name', 'max_length', order_item_id FROM order_items WHERE length(product_name) > 100
UNION ALL SELECT 'shop_orders', 'order_status', 'status_range', order_id FROM shop_orders WHERE order_status NOT IN (1, 2, 3)
)
