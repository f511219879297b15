-- load_shop_tables: reference result in DuckDB SQL over the shop tables registered as views.
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_written AS BIGINT) AS rows_written,
       CAST(rows_read - rows_written AS BIGINT) AS repeated_rows FROM (
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_written
UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS rows_written
UNION ALL SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS rows_written
UNION ALL SELECT 'product_categories' AS table_name, (SELECT count(*) FROM product_categories) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_categories)) AS rows_written
UNION ALL SELECT 'category_rules' AS table_name, (SELECT count(*) FROM category_rules) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_rules)) AS rows_written
UNION ALL SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_written
UNION ALL SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS rows_written
UNION ALL SELECT 'baskets' AS table_name, (SELECT count(*) FROM baskets) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM baskets)) AS rows_written
UNION ALL SELECT 'order_updates' AS table_name, (SELECT count(*) FROM order_updates) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS rows_written
)
