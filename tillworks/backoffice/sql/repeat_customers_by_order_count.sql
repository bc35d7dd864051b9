WITH their_orders AS (
    SELECT customer_name
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WINDOW account AS (PARTITION BY customer_id)
    QUALIFY count(*) OVER account > 3 AND bool_or(order_date > TIMESTAMP '2025-05-19') OVER account
)
SELECT order_count, count(*) AS customer_names
FROM (SELECT count(*) AS order_count FROM their_orders GROUP BY customer_name)
GROUP BY ALL
