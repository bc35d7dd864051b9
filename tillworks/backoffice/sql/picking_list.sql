SELECT order_item_id, order_id, order_date, sku, product_name, quantity
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'pending'
