-- items_for_order: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_item_id, product_id, product_name, quantity, price
FROM (SELECT DISTINCT * FROM order_items) i WHERE order_id = (SELECT min(order_id) FROM shop_orders)
