SELECT 'table_counts' AS report, 3::BIGINT AS row_count, count(*)::DECIMAL(38, 2) AS figure
FROM (FROM shop_customers UNION ALL BY NAME FROM shop_orders UNION ALL BY NAME FROM shop_products)
UNION ALL
SELECT 'orders_per_customer', count(DISTINCT customer_name), count(order_id)
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
UNION ALL
SELECT 'monthly_revenue', count(DISTINCT strftime(order_date, '%Y-%m')), coalesce(sum(total_amount), 0)
FROM shop_orders
WHERE order_date > TIMESTAMP '2025-03-20'
UNION ALL
SELECT 'frequent_big_spenders', count(*), count(DISTINCT customer_name)
FROM (
    SELECT customer_id, customer_name FROM shop_customers JOIN shop_orders USING (customer_id)
    GROUP BY ALL HAVING count(*) FILTER (total_amount > 500) > 5
)
UNION ALL
SELECT 'top_products', count(*), coalesce(sum(sold), 0)::BIGINT
FROM (
    SELECT sum(quantity) AS sold
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE order_date > TIMESTAMP '2025-05-19' GROUP BY product_id ORDER BY sold DESC LIMIT 20
)
UNION ALL
SELECT 'above_average_orders', count(*), coalesce(sum(total_amount), 0)
FROM (
    SELECT total_amount FROM shop_orders WINDOW account AS (PARTITION BY customer_id)
    QUALIFY total_amount * count(total_amount) OVER account > sum(total_amount) OVER account
)
