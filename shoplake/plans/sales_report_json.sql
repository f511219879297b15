-- sales_report_json: reference result in DuckDB SQL over the shop tables registered as views.
WITH r AS (
SELECT i.product_id, i.product_name, CAST(strftime(o.order_date, '%Y%U') AS BIGINT) AS week_number,
       CAST(SUM(i.price) AS DECIMAL(20,2)) AS product_sales_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS quantity_sold
FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_date >= TIMESTAMP '2019-11-01 00:00:00' AND o.order_date <= TIMESTAMP '2020-03-01 00:00:00'
GROUP BY 1, 2, 3
)
SELECT week_number,
       to_json({'parameters': {'interval': 'week', 'startdate': '2019-11-01T00:00:00',
                                'enddate': '2020-03-01T00:00:00'},
                'results': list({'product_id': product_id, 'productName': product_name,
                                 'week_number': week_number,
                                 'product_sales_revenue': CAST(product_sales_revenue AS VARCHAR),
                                 'quantity_sold': CAST(quantity_sold AS VARCHAR)}
                                ORDER BY product_id, product_name NULLS FIRST)})::VARCHAR AS document
FROM r GROUP BY week_number
