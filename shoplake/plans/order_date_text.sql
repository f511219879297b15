-- order_date_text: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_id, strftime(order_date, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN strftime(order_date, '%f') = '000000' THEN '' ELSE '.' || strftime(order_date, '%f') END || '+00:00' AS order_date_text
FROM shop_orders
