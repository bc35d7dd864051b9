SELECT order_id, customer_name, email, phone
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'pending'
