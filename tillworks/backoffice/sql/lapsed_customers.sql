SELECT customer_id, email, max(order_date) AS last_order, sum(total_amount)::DECIMAL(20, 2) AS total_spent
FROM shop_customers JOIN shop_orders USING (customer_id)
GROUP BY ALL
HAVING last_order <= TIMESTAMP '2024-06-18'
