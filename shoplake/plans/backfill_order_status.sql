-- backfill_order_status: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_id, customer_id, order_date, order_total,
       CAST(coalesce(order_status, 1) AS INTEGER) AS order_status
FROM shop_orders
