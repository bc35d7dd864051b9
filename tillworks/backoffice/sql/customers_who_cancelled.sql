SELECT DISTINCT customer_id, customer_name, email
FROM shop_customers JOIN shop_orders USING (customer_id)
WHERE status = 'cancelled'
