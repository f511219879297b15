-- product_category_pairs: reference result in DuckDB SQL over the shop tables registered as views.
SELECT pc.product_category_id, p.product_id, p.name AS product_name,
       c.category_id, c.name AS category_name
FROM product_categories pc JOIN products p ON p.product_id = pc.product_id
JOIN categories c ON c.category_id = pc.category_id
