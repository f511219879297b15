-- order_total_drift: reference result in DuckDB SQL over the shop tables registered as views.
WITH s AS (SELECT order_id, SUM(price) AS total FROM (SELECT DISTINCT * FROM order_items) i GROUP BY 1),
d AS (SELECT o.order_id, o.order_total, CAST(coalesce(s.total, 0) AS DECIMAL(20,2)) AS items_total
      FROM shop_orders o LEFT JOIN s ON s.order_id = o.order_id)
SELECT order_id, order_total, items_total, CAST(order_total - items_total AS DECIMAL(21,2)) AS difference
FROM d WHERE order_total <> items_total
