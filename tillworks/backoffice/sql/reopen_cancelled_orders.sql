SELECT * FROM shop_orders
UNION ALL
SELECT * REPLACE ((SELECT max(order_id) FROM shop_orders) + row_number() OVER (ORDER BY order_id) AS order_id,
                  TIMESTAMP '2025-06-18' AS order_date, 'pending' AS status,
                  TIMESTAMP '2025-06-18' AS created_at, TIMESTAMP '2025-06-18' AS updated_at)
FROM shop_orders
WHERE status = 'cancelled'
