-- status_transitions: reference result in DuckDB SQL over the shop tables registered as views.
WITH u AS (SELECT DISTINCT * FROM order_updates),
a AS (SELECT u.* FROM u JOIN shop_orders o ON o.order_id = u.order_id
      WHERE u.order_status IN (1, 2, 3)),
s AS (SELECT order_id, update_id, changed_at, order_status,
             lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS prev
      FROM a),
c AS (SELECT * FROM s WHERE prev IS NULL OR prev <> order_status)
SELECT order_id,
       CAST(row_number() OVER w AS INTEGER) AS step,
       CAST(order_status AS INTEGER) AS order_status,
       changed_at AS entered_at,
       lead(changed_at) OVER w AS left_at,
       (epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 1000000.0 AS seconds_in_status
FROM c
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
