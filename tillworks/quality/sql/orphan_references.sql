SELECT 'orders.customer_id' AS link, customer_id AS missing_id, count(*) AS row_count, min(order_id) AS first_row_id
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
GROUP BY ALL
UNION ALL
SELECT 'order_items.order_id', order_id, count(*), min(order_item_id)
FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
GROUP BY ALL
UNION ALL
SELECT 'order_items.product_id', product_id, count(*), min(order_item_id)
FROM shop_order_items ANTI JOIN shop_products USING (product_id)
GROUP BY ALL
