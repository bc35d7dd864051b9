SELECT order_id, customer_id,
       row_number() OVER history AS order_number,
       (sum(total_amount) OVER history)::DECIMAL(20, 2) AS running_spent,
       (order_date::DATE - lag(order_date::DATE) OVER history)::INT AS days_since_previous
FROM shop_orders
WHERE order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
