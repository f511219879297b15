-- local_times_to_utc: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_id,
       CAST(timezone('UTC', timezone('America/Los_Angeles', order_date)) AS TIMESTAMP) AS order_date_utc
FROM shop_orders
