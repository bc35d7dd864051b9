SELECT order_id, order_date, total_amount
FROM shop_orders
WHERE status = 'pending' AND total_amount > 0 AND order_date <= TIMESTAMP '2025-06-04'
