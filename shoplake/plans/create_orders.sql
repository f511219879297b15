-- create_orders: reference result in DuckDB SQL over the shop tables registered as views.
WITH m AS (SELECT (SELECT max(customer_id) FROM customers) AS mc,
                  (SELECT max(order_id) FROM shop_orders) AS mo),
b AS (SELECT basket_id, customer_id, product_ids,
             row_number() OVER (ORDER BY basket_id) AS r FROM baskets),
n AS (SELECT basket_id, row_number() OVER (ORDER BY basket_id) AS cr FROM baskets WHERE customer_id IS NULL),
e AS (SELECT basket_id, unnest(product_ids) AS product_id FROM baskets),
t AS (SELECT e.basket_id, SUM(p.price) AS total FROM e JOIN products p ON p.product_id = e.product_id GROUP BY 1)
SELECT b.basket_id, CAST(coalesce(b.customer_id, m.mc + n.cr) AS BIGINT) AS customer_id,
       CAST(m.mo + b.r AS BIGINT) AS order_id, TIMESTAMP '2026-11-01 00:00:00' AS order_date,
       CAST(coalesce(t.total, 0) AS DECIMAL(10,2)) AS order_total, CAST(1 AS INTEGER) AS order_status,
       CAST(len(b.product_ids) AS INTEGER) AS item_count
FROM b CROSS JOIN m LEFT JOIN n ON n.basket_id = b.basket_id LEFT JOIN t ON t.basket_id = b.basket_id
