SELECT order_id, if(billing_address IS NULL, shipping_address, billing_address) AS invoice_address FROM shop_orders
