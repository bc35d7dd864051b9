SELECT date_trunc('week', order_date)::TIMESTAMP AS week, count(*) AS orders,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM shop_orders
GROUP BY ALL
