SELECT order_id, total_amount,
       CASE WHEN total_amount IS NULL THEN 'unpriced' WHEN total_amount > 500 THEN 'large'
            WHEN total_amount > 100 THEN 'medium' WHEN total_amount >= 0 THEN 'small' ELSE 'refund' END AS band
FROM shop_orders
