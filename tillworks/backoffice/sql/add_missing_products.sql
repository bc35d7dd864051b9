SELECT * FROM shop_products
UNION ALL BY NAME
SELECT product_id, 'Unknown product' AS product_name, max(unit_price) AS price, 0 AS stock_quantity,
       TIMESTAMP '2025-06-18' AS created_at, TIMESTAMP '2025-06-18' AS updated_at
FROM shop_order_items ANTI JOIN shop_products USING (product_id)
GROUP BY product_id
