-- customers_with_orders: reference result in DuckDB SQL over the shop tables registered as views.
SELECT * FROM customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
