WITH sold AS (
    SELECT category, date_trunc('month', order_date)::TIMESTAMP AS month, order_id, customer_id, quantity,
           unit_price::DECIMAL(30, 2) * quantity * (100 - discount) * 0.01 AS net
    FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
)
SELECT CASE grouping(category, month) WHEN 0 THEN 'month' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, month,
       sum(quantity)::BIGINT AS units,
       round(coalesce(sum(net), 0), 2)::DECIMAL(38, 2) AS revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM sold
GROUP BY ROLLUP (category, month)
HAVING count(*) > 0
