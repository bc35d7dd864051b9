WITH earlier AS (
    SELECT later.order_id, count(sooner.order_id) AS previous_orders
    FROM shop_orders later
    LEFT JOIN shop_orders sooner ON sooner.customer_id = later.customer_id AND sooner.order_date < later.order_date
    GROUP BY ALL
)
SELECT order_id, customer_id, total_amount,
       count(order_item_id) AS item_count,
       sum(quantity)::BIGINT AS total_items,
       customer_name, previous_orders
FROM shop_orders
JOIN earlier USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
