SELECT unnest(generate_series(min(order_date::DATE), max(order_date::DATE), INTERVAL 1 DAY))::DATE AS day
FROM shop_orders
EXCEPT
SELECT order_date::DATE FROM shop_orders
