SELECT customer_id, customer_name, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_spent,
       max(order_date) AS last_order, list(order_date ORDER BY order_date NULLS LAST)[4] AS repeat_since
FROM shop_customers JOIN shop_orders USING (customer_id)
GROUP BY ALL
HAVING count(*) > 3
