-- status_by_month: reference result in DuckDB SQL over the shop tables registered as views.
SELECT CAST(strftime(o.order_date, '%Y%m') AS BIGINT) AS month_number, CASE o.order_status WHEN 1 THEN 'waiting for delivery' WHEN 2 THEN 'on its way' WHEN 3 THEN 'delivered'
       ELSE CAST(o.order_status AS VARCHAR) END AS status_label,
       CAST(count(*) AS BIGINT) AS order_count
FROM shop_orders o GROUP BY 1, 2
