SELECT * FROM shop_customers
WHERE length(customer_name) < 4 OR right(customer_name, 3) <> 'dup'
