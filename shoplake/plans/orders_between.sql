-- orders_between: reference result in DuckDB SQL over the shop tables registered as views.
SELECT * FROM shop_orders o WHERE o.order_date >= TIMESTAMP '2019-11-01 00:00:00' AND o.order_date <= TIMESTAMP '2020-03-01 00:00:00'
