-- order_counts: reference result in DuckDB SQL over the shop tables registered as views.
SELECT c.customer_id, CAST(count(o.order_id) AS BIGINT) AS order_count
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY 1
