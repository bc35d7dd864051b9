SELECT product_name, category, count(DISTINCT customer_id) AS unique_customers, sum(quantity)::BIGINT AS total_sold
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
WHERE order_date > TIMESTAMP '2025-05-19'
GROUP BY product_id, product_name, category
ORDER BY total_sold DESC, product_id
LIMIT 20
