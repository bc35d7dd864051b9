SELECT customer_name, count(*) AS accounts FROM shop_customers GROUP BY ALL HAVING accounts > 1
