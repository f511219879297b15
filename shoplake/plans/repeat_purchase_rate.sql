-- repeat_purchase_rate: reference result in DuckDB SQL over the shop tables registered as views.
WITH ranked AS (
  SELECT customer_id, order_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k
  FROM shop_orders),
firsts AS (
  SELECT f.customer_id, f.order_date AS first_date, s.order_date AS second_date
  FROM ranked f LEFT JOIN ranked s ON s.customer_id = f.customer_id AND s.k = 2
  WHERE f.k = 1)
SELECT CAST(strftime(first_date, '%Y%m') AS BIGINT) AS cohort_month,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE second_date <= first_date + INTERVAL 30 DAY) AS BIGINT) AS repeat_30d,
       CAST(count(*) FILTER (WHERE second_date <= first_date + INTERVAL 90 DAY) AS BIGINT) AS repeat_90d,
       CAST(count(*) FILTER (WHERE second_date <= first_date + INTERVAL 365 DAY) AS BIGINT) AS repeat_365d
FROM firsts GROUP BY 1
