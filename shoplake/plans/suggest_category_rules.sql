-- suggest_category_rules: reference result in DuckDB SQL over the shop tables registered as views.
WITH named AS (
  SELECT DISTINCT l.product_id, c.name AS category_name
  FROM product_categories l JOIN categories c ON c.category_id = l.category_id),
counted AS (SELECT product_id, name FROM products WHERE product_id IN (SELECT product_id FROM named)),
words AS (
  SELECT DISTINCT word FROM (SELECT unnest(regexp_split_to_array(name, '[ \t]+')) AS word FROM counted) WHERE word <> ''),
matched AS (SELECT word, product_id FROM words JOIN counted ON contains(name, word)),
frequent AS (SELECT word, COUNT(*) AS matched_products FROM matched GROUP BY word HAVING COUNT(*) >= 10)
SELECT word AS name_contains, category_name, matched_products, COUNT(*) AS correct_products
FROM frequent JOIN matched USING (word) JOIN named USING (product_id)
WHERE NOT EXISTS (SELECT 1 FROM category_rules r WHERE r.name_contains = word AND r.category_name = named.category_name
                  AND r.price_below IS NULL)
GROUP BY word, category_name, matched_products
HAVING 100 * COUNT(*) >= 90 * matched_products
