SELECT payment_method, count(DISTINCT customer_id) AS customers, count(DISTINCT order_date::DATE) AS days_used
FROM shop_orders
GROUP BY ALL
