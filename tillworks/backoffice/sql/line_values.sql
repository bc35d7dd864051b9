SELECT order_item_id, unit_price::DECIMAL(30, 2) * quantity * (100 - discount) * 0.01 AS line_value
FROM shop_order_items
