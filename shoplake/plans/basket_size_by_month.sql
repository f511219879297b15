-- basket_size_by_month: reference result in DuckDB SQL over the shop tables registered as views.
WITH per_order AS (
  SELECT order_id, count(*) AS n_lines, SUM(quantity) AS n_units, count(DISTINCT product_id) AS n_products
  FROM (SELECT DISTINCT * FROM order_items) i GROUP BY 1)
SELECT CAST(strftime(o.order_date, '%Y%m') AS BIGINT) AS month_number,
       CAST(count(*) AS BIGINT) AS orders, CAST(SUM(p.n_lines) AS BIGINT) AS lines,
       CAST(SUM(p.n_units) AS BIGINT) AS units,
       CAST(SUM(p.n_products) AS DOUBLE) / count(*) AS products_per_order
FROM per_order p JOIN shop_orders o ON o.order_id = p.order_id
GROUP BY 1
