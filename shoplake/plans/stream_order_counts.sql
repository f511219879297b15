-- stream_order_counts: reference result in DuckDB SQL over the shop tables registered as views.
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(SUM(order_total) AS DECIMAL(20,2)) AS order_value
FROM shop_orders GROUP BY 1
