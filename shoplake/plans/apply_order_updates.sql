-- apply_order_updates: reference result in DuckDB SQL over the shop tables registered as views.
WITH u AS (SELECT DISTINCT * FROM order_updates),
a AS (SELECT u.* FROM u JOIN shop_orders o ON o.order_id = u.order_id
      WHERE u.order_status IS NULL OR u.order_status IN (1, 2, 3)),
s AS (SELECT order_id, order_status FROM (
        SELECT order_id, order_status,
               row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS k
        FROM a WHERE order_status IS NOT NULL) WHERE k = 1),
d AS (SELECT order_id, order_date FROM (
        SELECT order_id, order_date,
               row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS k
        FROM a WHERE order_date IS NOT NULL) WHERE k = 1)
SELECT o.order_id, o.customer_id, coalesce(d.order_date, o.order_date) AS order_date, o.order_total,
       CAST(coalesce(s.order_status, o.order_status) AS INTEGER) AS order_status
FROM shop_orders o LEFT JOIN s ON s.order_id = o.order_id LEFT JOIN d ON d.order_id = o.order_id
