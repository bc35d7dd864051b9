WITH calendar AS (
    SELECT unnest(generate_series(min(order_date::DATE), max(order_date::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM shop_orders
)
SELECT day,
       count(*) FILTER (order_date::DATE = day) AS orders,
       coalesce(sum(total_amount) FILTER (order_date::DATE = day), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue_30d,
       count(DISTINCT customer_id) AS customers_30d
FROM calendar
LEFT JOIN shop_orders ON order_date::DATE BETWEEN day - 29 AND day
GROUP BY day
