WITH monthly AS (
    SELECT date_trunc('month', order_date)::TIMESTAMP AS month, category, product_id, product_name,
           count(DISTINCT customer_id) AS unique_customers, sum(quantity)::BIGINT AS total_sold
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT month, category,
       (row_number() OVER (PARTITION BY month, category ORDER BY total_sold DESC, product_id))::INT AS position,
       product_id, product_name, unique_customers, total_sold
FROM monthly
QUALIFY position <= 3
