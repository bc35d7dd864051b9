SELECT order_id, row_number() OVER (ORDER BY order_id) AS invoice_number FROM shop_orders WHERE status = 'completed'
