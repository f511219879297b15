-- uncategorized_products: reference result in DuckDB SQL over the shop tables registered as views.
SELECT * FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id
                  WHERE pc.product_id = p.product_id)
