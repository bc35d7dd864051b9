SELECT order_id, customer_id, total_amount
FROM shop_orders
WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, order_id
LIMIT 20
