-- sales_lines: reference result in DuckDB SQL over the shop tables registered as views.
SELECT i.order_item_id, i.product_id, i.product_name, CAST(strftime(o.order_date, '%Y%U') AS BIGINT) AS week_number, i.price, i.quantity
FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_date >= TIMESTAMP '2019-11-01 00:00:00' AND o.order_date <= TIMESTAMP '2020-03-01 00:00:00'
