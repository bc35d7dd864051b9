SELECT order_id, date_trunc('week', order_date)::TIMESTAMP AS week, date_trunc('month', order_date)::TIMESTAMP AS month
FROM shop_orders
