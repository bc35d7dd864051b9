WITH spend AS (
    SELECT customer_id, coalesce(sum(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(20, 2) AS total_spent
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, total_spent,
       rank() OVER biggest_first AS spend_rank,
       (1 + 10 * (rank() OVER biggest_first - 1) // count(*) OVER ())::INT AS decile,
       (sum(total_spent) OVER biggest_first)::DECIMAL(20, 2) AS cumulative_spent
FROM spend
WINDOW biggest_first AS (ORDER BY total_spent DESC)
