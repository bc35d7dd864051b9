SELECT date_trunc('month', order_date)::TIMESTAMP AS month,
       count(*) AS orders,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM shop_orders
WHERE order_date > TIMESTAMP '2025-03-20'
GROUP BY ALL
