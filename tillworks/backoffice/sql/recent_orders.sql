SELECT order_id, customer_id, order_date, status, total_amount
FROM shop_orders
WHERE order_date > TIMESTAMP '2025-06-11'
