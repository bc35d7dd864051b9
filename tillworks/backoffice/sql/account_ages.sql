SELECT customer_id, year(age(TIMESTAMP '2025-06-18', created_at))::INT AS years
FROM shop_customers
WHERE created_at <= TIMESTAMP '2025-06-18'
