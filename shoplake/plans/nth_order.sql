-- nth_order: reference result in DuckDB SQL over the shop tables registered as views.
SELECT * FROM shop_orders ORDER BY order_id LIMIT 1 OFFSET 2
