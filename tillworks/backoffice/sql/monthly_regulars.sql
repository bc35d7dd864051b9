SELECT customer_id, email, count(DISTINCT strftime(order_date, '%Y-%m')) AS active_months,
       sum(total_amount)::DECIMAL(20, 2) AS total_spent
FROM shop_customers JOIN shop_orders USING (customer_id)
GROUP BY ALL
HAVING active_months >= 6
