SELECT customer_id, customer_name AS name, email FROM shop_customers
