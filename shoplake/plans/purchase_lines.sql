-- purchase_lines: reference result in DuckDB SQL over the shop tables registered as views.
SELECT i.order_item_id, pc.product_category_id, c.customer_id, c.first_name AS customer_first_name,
       cat.category_id, cat.name AS category_name, i.quantity
FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
 JOIN product_categories pc ON pc.product_id = p.product_id
 JOIN categories cat ON cat.category_id = pc.category_id
