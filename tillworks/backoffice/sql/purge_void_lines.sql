SELECT * FROM shop_order_items WHERE quantity <> 0 AND (discount IS NULL OR discount <= 100)
