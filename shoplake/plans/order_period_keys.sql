-- order_period_keys: reference result in DuckDB SQL over the shop tables registered as views.
SELECT o.order_id, CAST(concat(year(o.order_date), month(o.order_date), strftime(o.order_date, '%d')) AS BIGINT) AS day_number, CAST(strftime(o.order_date, '%Y%U') AS BIGINT) AS week_number, CAST(strftime(o.order_date, '%Y%m') AS BIGINT) AS month_number
FROM shop_orders o
