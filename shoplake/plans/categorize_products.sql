-- categorize_products: reference result in DuckDB SQL over the shop tables registered as views.
SELECT p.product_id, r.rule_id, c.category_id
FROM products p
JOIN category_rules r ON (r.name_contains IS NULL OR contains(p.name, r.name_contains))
                     AND (r.price_below IS NULL OR p.price < r.price_below)
JOIN categories c ON c.name = r.category_name
