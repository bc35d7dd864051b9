SELECT customer_id, customer_name, email
FROM shop_customers
WHERE length(customer_name) > 3 AND right(customer_name, 3) = 'dup'
