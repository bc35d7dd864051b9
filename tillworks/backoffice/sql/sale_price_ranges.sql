SELECT product_id, min(unit_price) AS lowest_price, max(unit_price) AS highest_price FROM shop_order_items GROUP BY ALL
