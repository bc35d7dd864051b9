SELECT days_back, customer_name, count(*) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_spent,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order, max(order_date) AS last_order
FROM (SELECT *, unnest([30, 90, 365]) AS days_back FROM shop_orders) JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND order_date > DATE '2025-06-18' - days_back
GROUP BY ALL
