SELECT order_id, order_date, (order_date::DATE - DATE '2025-06-18')::INT AS days_ahead
FROM shop_orders
WHERE days_ahead > 0
