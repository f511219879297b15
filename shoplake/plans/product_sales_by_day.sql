-- product_sales_by_day: reference result in DuckDB SQL over the shop tables registered as views.
SELECT i.product_id, i.product_name, CAST(concat(year(o.order_date), month(o.order_date), strftime(o.order_date, '%d')) AS BIGINT) AS day_number,
       CAST(SUM(i.price) AS DECIMAL(20,2)) AS product_sales_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS quantity_sold
FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_date >= TIMESTAMP '2019-11-01 00:00:00' AND o.order_date <= TIMESTAMP '2020-03-01 00:00:00'
GROUP BY 1, 2, 3
