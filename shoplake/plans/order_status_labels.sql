-- order_status_labels: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_id, order_status, CASE order_status WHEN 1 THEN 'waiting for delivery' WHEN 2 THEN 'on its way' WHEN 3 THEN 'delivered'
       ELSE CAST(order_status AS VARCHAR) END AS status_label
FROM shop_orders
