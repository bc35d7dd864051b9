SELECT order_id, order_date + INTERVAL 30 DAY AS return_by FROM shop_orders WHERE status = 'completed'
