SELECT city, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM shop_customers JOIN shop_orders USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, city NULLS LAST
