-- product_pairs_bought_together: reference result in DuckDB SQL over the shop tables registered as views.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
HAVING count(*) >= 20
