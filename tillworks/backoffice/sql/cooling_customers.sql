SELECT customer_name, sum(total_amount)::DECIMAL(20, 2) AS total_spent, max(order_date) AS last_order
FROM shop_customers JOIN shop_orders USING (customer_id)
WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-20'
GROUP BY ALL
HAVING last_order <= TIMESTAMP '2025-05-19'
