-- item_rows_json: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_item_id,
       to_json({'order_item_id': order_item_id, 'order_id': order_id, 'product_id': product_id,
                'product_name': product_name, 'price': CAST(price AS VARCHAR), 'quantity': quantity})::VARCHAR AS document
FROM (SELECT DISTINCT * FROM order_items) i
