SELECT order_id, count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS units
FROM shop_order_items
GROUP BY ALL
