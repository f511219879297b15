-- product_name_variants: reference result in DuckDB SQL over the shop tables registered as views.
SELECT i.product_id, i.product_name, p.name AS current_name, CAST(count(*) AS BIGINT) AS lines,
       coalesce(i.product_name = p.name, false) AS matches_current
FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2, 3
