-- quarantine_order_items: reference result in DuckDB SQL over the shop tables registered as views.
SELECT i.order_item_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
            WHEN i.product_name IS NULL THEN 'missing_name'
            WHEN i.quantity < 1 THEN 'bad_quantity' END AS reason
FROM (SELECT DISTINCT * FROM order_items) i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
   OR i.product_name IS NULL OR i.quantity < 1
