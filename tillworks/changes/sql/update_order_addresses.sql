SELECT * REPLACE (repeat('Shipping address padding. ', 3) AS shipping_address,
                  repeat('Billing address padding. ', 3) AS billing_address)
FROM shop_orders
WHERE status = 'pending'
UNION ALL
SELECT * FROM shop_orders WHERE status IS DISTINCT FROM 'pending'
