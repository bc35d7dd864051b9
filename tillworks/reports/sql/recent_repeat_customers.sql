WITH their_orders AS (
    SELECT customer_id, total_amount
    FROM shop_orders
    WINDOW account AS (PARTITION BY customer_id)
    QUALIFY count(*) OVER account > 3 AND bool_or(order_date > TIMESTAMP '2025-05-19') OVER account
)
SELECT customer_name, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_spent
FROM their_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL
