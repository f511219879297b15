-- replicate_customers: reference result in DuckDB SQL over the shop tables registered as views.
SELECT c.customer_id, CAST(k.copy AS INTEGER) AS copy, c.first_name, c.last_name
FROM customers c CROSS JOIN (SELECT range AS copy FROM range(4)) k
