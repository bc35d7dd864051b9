SELECT customer_name,
       count(*) AS total_orders,
       sum(total_amount)::DECIMAL(20, 2) AS total_spent,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order,
       max(order_date) AS last_order
FROM shop_customers JOIN shop_orders USING (customer_id)
WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-20'
GROUP BY ALL
ORDER BY total_spent DESC NULLS FIRST, customer_name
