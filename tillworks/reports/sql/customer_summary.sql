SELECT shop_customers.*,
       count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS total_spent,
       max(order_date) AS last_order,
       min(order_date) AS first_order,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
