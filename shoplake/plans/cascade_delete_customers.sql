-- cascade_delete_customers: reference result in DuckDB SQL over the shop tables registered as views.
WITH dc AS (SELECT customer_id FROM customers WHERE customer_id % 100 = 0),
gone_orders AS (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM dc))
SELECT 'customers' AS table_name, customer_id AS row_id FROM dc
UNION ALL SELECT 'shop_orders', order_id FROM gone_orders
UNION ALL SELECT DISTINCT 'order_items', order_item_id FROM order_items WHERE order_id IN (SELECT order_id FROM gone_orders)
