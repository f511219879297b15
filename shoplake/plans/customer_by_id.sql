-- customer_by_id: reference result in DuckDB SQL over the shop tables registered as views.
SELECT customer_id, first_name, last_name
FROM customers WHERE customer_id IN (10000000001, 10000000002, 5)
