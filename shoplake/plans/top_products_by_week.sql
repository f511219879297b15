-- top_products_by_week: reference result in DuckDB SQL over the shop tables registered as views.
WITH r AS (
  SELECT CAST(strftime(o.order_date, '%Y%U') AS BIGINT) AS week_number, i.product_id, CAST(SUM(i.price) AS DECIMAL(20,2)) AS revenue
  FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_date >= TIMESTAMP '2019-11-01 00:00:00' AND o.order_date <= TIMESTAMP '2020-03-01 00:00:00'
  GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY week_number ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT week_number, product_id, revenue, rank FROM k WHERE rank <= 10
