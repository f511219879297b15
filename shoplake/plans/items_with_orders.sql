-- items_with_orders: reference result in DuckDB SQL over the shop tables registered as views.
SELECT i.order_item_id, i.order_id, i.product_id, i.product_name, i.price, i.quantity,
       o.customer_id, o.order_date, o.order_total, o.order_status
FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
