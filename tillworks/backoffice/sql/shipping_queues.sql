WITH waiting AS (SELECT * FROM shop_orders WHERE status = 'pending' AND order_date IS NOT NULL)
SELECT this.order_id, this.shipping_method, count(ahead.order_id) AS orders_ahead
FROM waiting this
LEFT JOIN waiting ahead
       ON ahead.shipping_method IS NOT DISTINCT FROM this.shipping_method AND ahead.order_date < this.order_date
GROUP BY ALL
