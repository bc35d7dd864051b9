SELECT * FROM shop_orders
UNION ALL BY NAME
SELECT max(order_id) OVER () + row_number() OVER (ORDER BY order_id) AS order_id, customer_id, order_date, total_amount,
       'deleted' AS status, 'DELETED ROW FOR BLOAT' AS notes,
       TIMESTAMP '2025-06-18' AS created_at, TIMESTAMP '2025-06-18' AS updated_at
FROM shop_orders
