SELECT order_id, total_amount AS stored_total,
       round(coalesce(sum(unit_price::DECIMAL(30, 2) * quantity * (100 - discount) * 0.01), 0), 2) AS line_total,
       count(order_item_id) AS line_count,
       stored_total - line_total AS difference
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id, total_amount
HAVING stored_total IS DISTINCT FROM line_total
