SELECT DISTINCT product_id, product_name, sku
FROM shop_products JOIN shop_order_items USING (product_id)
WHERE quantity < 0
