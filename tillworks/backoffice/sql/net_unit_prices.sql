SELECT order_item_id, round(unit_price::DECIMAL(30, 2) * (100 - discount) * 0.01, 2) AS net_unit_price
FROM shop_order_items
