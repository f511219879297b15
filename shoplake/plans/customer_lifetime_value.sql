-- customer_lifetime_value: reference result in DuckDB SQL over the shop tables registered as views.
WITH p AS (
  SELECT o.customer_id, count(DISTINCT i.product_id) AS n
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  GROUP BY 1)
SELECT o.customer_id, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       CAST(count(*) AS BIGINT) AS orders, CAST(SUM(o.order_total) AS DECIMAL(20,2)) AS order_value,
       -- Half-up rounding of the mean, in whole cents so that no floating point enters.
       CAST(CAST((CAST(SUM(o.order_total) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*))
                 AS DECIMAL(22,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS average_order_value,
       CAST(coalesce(max(p.n), 0) AS BIGINT) AS products_bought
FROM shop_orders o LEFT JOIN p ON p.customer_id = o.customer_id
GROUP BY 1
