-- customer_monthly_orders: reference result in DuckDB SQL over the shop tables registered as views.
SELECT o.customer_id, CAST(strftime(o.order_date, '%Y%m') AS BIGINT) AS month_number, CAST(count(*) AS BIGINT) AS order_count,
       CAST(SUM(o.order_total) AS DECIMAL(20,2)) AS order_value
FROM shop_orders o GROUP BY 1, 2
