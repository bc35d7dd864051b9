SELECT state, count(DISTINCT customer_id) AS customers, count(order_id) AS orders
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
