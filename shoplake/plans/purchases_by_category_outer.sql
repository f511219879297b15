-- purchases_by_category_outer: reference result in DuckDB SQL over the shop tables registered as views.
SELECT c.customer_id, c.first_name AS customer_first_name, cat.category_id, cat.name AS category_name,
       CAST(SUM(i.quantity) AS BIGINT) AS number_purchased
FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
LEFT JOIN product_categories pc ON pc.product_id = p.product_id
LEFT JOIN categories cat ON cat.category_id = pc.category_id
GROUP BY 1, 2, 3, 4
