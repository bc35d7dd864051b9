SELECT order_id, list_max([order_date, created_at, updated_at]) AS last_activity FROM shop_orders
