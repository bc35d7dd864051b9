WITH named AS (
    SELECT customer_name, status, total_amount,
           count(*) OVER account > 3 AND bool_or(order_date > TIMESTAMP '2025-05-19') OVER account AS qualifies
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WINDOW account AS (PARTITION BY customer_id)
)
SELECT customer_name,
       count(*) FILTER (qualifies) AS order_count,
       (sum(total_amount) FILTER (qualifies))::DECIMAL(20, 2) AS total_spent,
       count(*) FILTER (status = 'completed') AS completed_orders,
       max(total_amount) FILTER (status = 'completed') AS largest_completed
FROM named
GROUP BY ALL
HAVING bool_or(qualifies)
