SELECT * FROM shop_orders
WHERE notes IS DISTINCT FROM 'DELETED ROW FOR BLOAT' AND status IS DISTINCT FROM 'deleted'
