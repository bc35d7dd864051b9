SELECT product_id, product_name, count(order_item_id) AS line_count, sum(quantity)::BIGINT AS units
FROM shop_products LEFT JOIN shop_order_items USING (product_id)
GROUP BY ALL
