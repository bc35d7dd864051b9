SELECT customer_id, customer_name,
       count(DISTINCT strftime(order_date, '%Y-%m')) AS active_months,
       count(DISTINCT yearweek(order_date)) AS active_weeks,
       count(order_id) AS total_orders,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value,
       stddev_samp(total_amount) AS order_value_stddev,
       max(order_date) AS last_order_date,
       min(order_date) AS first_order_date
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
