-- category_sales_by_month: reference result in DuckDB SQL over the shop tables registered as views.
SELECT cat.category_id, cat.name AS category_name, CAST(strftime(o.order_date, '%Y%m') AS BIGINT) AS month_number,
       CAST(SUM(i.price) AS DECIMAL(20,2)) AS product_sales_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS quantity_sold
FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
JOIN product_categories pc ON pc.product_id = p.product_id
JOIN categories cat ON cat.category_id = pc.category_id
GROUP BY 1, 2, 3
