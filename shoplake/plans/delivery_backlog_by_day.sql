-- delivery_backlog_by_day: reference result in DuckDB SQL over the shop tables registered as views.
-- Each state of an order is a span of days, and every day counts the spans it lies in.
WITH counted AS (
    SELECT DISTINCT u.update_id, u.order_id, u.order_status, u.changed_at, o.order_date
    FROM order_updates u JOIN shop_orders o ON o.order_id = u.order_id
    WHERE u.order_status IN (1, 2, 3)
), states AS (
    SELECT order_status, CAST(changed_at AS DATE) AS day_from,
           lead(CAST(changed_at AS DATE)) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS day_to
    FROM counted
    UNION ALL
    SELECT 1, CAST(min(order_date) AS DATE), CAST(min(changed_at) AS DATE)
    FROM counted GROUP BY order_id
), days AS (
    SELECT CAST(unnest(generate_series(
        (SELECT CAST(min(day_from) AS TIMESTAMP) FROM states),
        (SELECT max(changed_at) FROM counted), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day, order_status, count(*) AS order_count
FROM days JOIN states ON day >= day_from AND (day_to IS NULL OR day < day_to)
GROUP BY day, order_status
