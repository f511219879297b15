-- restate_monthly_sales: reference result in DuckDB SQL over the shop tables registered as views.
WITH moves AS (
    SELECT order_id, order_date AS new_date
    FROM order_updates
    WHERE order_date IS NOT NULL AND (order_status IS NULL OR order_status IN (1, 2, 3))
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), lines AS (
    SELECT i.product_id, i.price, i.quantity, o.order_date AS old_date,
           coalesce(m.new_date, o.order_date) AS new_date
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN moves m ON m.order_id = i.order_id
), old AS (
    SELECT product_id, CAST(strftime(old_date, '%Y%m') AS BIGINT) AS month_number,
           sum(price) AS revenue, sum(quantity) AS quantity
    FROM lines GROUP BY ALL
), new AS (
    SELECT product_id, CAST(strftime(new_date, '%Y%m') AS BIGINT) AS month_number,
           sum(price) AS revenue, sum(quantity) AS quantity
    FROM lines GROUP BY ALL
), both_views AS (
    SELECT product_id, month_number,
           CAST(coalesce(old.revenue, 0) AS DECIMAL(20, 2)) AS old_revenue,
           CAST(coalesce(new.revenue, 0) AS DECIMAL(20, 2)) AS new_revenue,
           CAST(coalesce(old.quantity, 0) AS BIGINT) AS old_quantity,
           CAST(coalesce(new.quantity, 0) AS BIGINT) AS new_quantity
    FROM old FULL JOIN new USING (product_id, month_number)
)
SELECT * FROM both_views WHERE old_revenue <> new_revenue OR old_quantity <> new_quantity
