-- orders_for_customer: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_id, order_status, order_date, order_total
FROM shop_orders WHERE customer_id = 10000000001
