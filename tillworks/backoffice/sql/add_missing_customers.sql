SELECT * FROM shop_customers
UNION ALL BY NAME
SELECT DISTINCT customer_id, 'Unknown customer' AS customer_name, customer_id || '@unknown.invalid' AS email,
       'USA' AS country, TIMESTAMP '2025-06-18' AS created_at, TIMESTAMP '2025-06-18' AS updated_at
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
