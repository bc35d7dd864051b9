SELECT customer_id, customer_name, email
FROM shop_customers JOIN shop_orders USING (customer_id)
GROUP BY ALL
HAVING count(order_date) > count(DISTINCT order_date::DATE)
