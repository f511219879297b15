-- build_clean_shop: reference result in DuckDB SQL over the shop tables registered as views.
WITH bad_customers AS (
    SELECT customer_id FROM customers WHERE length(first_name) > 50 OR length(last_name) > 50
), bad_products AS (
    SELECT product_id FROM products WHERE length(name) > 100
), bad_categories AS (
    SELECT category_id FROM categories WHERE length(name) > 100
), good_customers AS (
    SELECT customer_id FROM customers EXCEPT SELECT customer_id FROM bad_customers
), good_products AS (
    SELECT product_id FROM products EXCEPT SELECT product_id FROM bad_products
), good_categories AS (
    SELECT category_id FROM categories EXCEPT SELECT category_id FROM bad_categories
), orders AS (
    SELECT order_id, CASE WHEN coalesce(order_status, 1) NOT IN (1, 2, 3) THEN 'value'
                          WHEN customer_id NOT IN (SELECT customer_id FROM good_customers) THEN 'reference' END AS reason
    FROM shop_orders
), items AS (
    SELECT order_item_id,
           CASE WHEN product_name IS NULL OR length(product_name) > 100 THEN 'value'
                WHEN order_id NOT IN (SELECT order_id FROM orders WHERE reason IS NULL)
                     OR product_id NOT IN (SELECT product_id FROM good_products) THEN 'reference' END AS reason
    FROM (SELECT DISTINCT * FROM order_items)
)
SELECT 'customers' AS table_name, customer_id AS row_id, 'value' AS reason FROM bad_customers
UNION ALL SELECT 'products', product_id, 'value' FROM bad_products
UNION ALL SELECT 'categories', category_id, 'value' FROM bad_categories
UNION ALL SELECT 'product_categories', product_category_id, 'reference' FROM product_categories
          WHERE product_id NOT IN (SELECT product_id FROM good_products)
             OR category_id NOT IN (SELECT category_id FROM good_categories)
UNION ALL SELECT 'shop_orders', order_id, reason FROM orders WHERE reason IS NOT NULL
UNION ALL SELECT 'order_items', order_item_id, reason FROM items WHERE reason IS NOT NULL
