-- basket_totals: reference result in DuckDB SQL over the shop tables registered as views.
WITH e AS (SELECT basket_id, unnest(product_ids) AS product_id FROM baskets),
t AS (SELECT e.basket_id, SUM(p.price) AS total FROM e JOIN products p ON p.product_id = e.product_id GROUP BY 1)
SELECT b.basket_id, CAST(len(b.product_ids) AS INTEGER) AS item_count,
       CAST(coalesce(t.total, 0) AS DECIMAL(20,2)) AS basket_total
FROM baskets b LEFT JOIN t ON t.basket_id = b.basket_id
