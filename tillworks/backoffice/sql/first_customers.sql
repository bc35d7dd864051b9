SELECT * FROM shop_customers
ORDER BY customer_id
LIMIT 100
