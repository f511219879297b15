-- match_products: reference result in DuckDB SQL over the shop tables registered as views.
SELECT product_id, name, price FROM products
WHERE contains(name, 'Display') AND price < 500.00
