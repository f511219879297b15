-- sales_json_export: reference result in DuckDB SQL over the shop tables registered as views.
WITH r AS (
SELECT i.product_id, i.product_name, CAST(strftime(o.order_date, '%Y%m') AS BIGINT) AS month_number,
       CAST(SUM(i.price) AS DECIMAL(20,2)) AS product_sales_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS quantity_sold
FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id

GROUP BY 1, 2, 3
)
SELECT product_id, product_name, month_number,
       to_json({'product_id': product_id, 'productName': product_name, 'month_number': month_number,
                'product_sales_revenue': CAST(product_sales_revenue AS VARCHAR),
                'quantity_sold': CAST(quantity_sold AS VARCHAR)})::VARCHAR AS document
FROM r
