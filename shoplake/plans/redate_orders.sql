-- redate_orders: reference result in DuckDB SQL over the shop tables registered as views.
SELECT order_id, customer_id,
       CASE WHEN order_id % 10 = 0
            THEN CAST(timezone('UTC', timezone('America/Los_Angeles', order_date)) AS TIMESTAMP)
            ELSE order_date END AS order_date,
       order_total, order_status
FROM shop_orders
