SELECT product_id, product_name, stock_quantity FROM shop_products
ORDER BY stock_quantity NULLS LAST, product_id
LIMIT 10
