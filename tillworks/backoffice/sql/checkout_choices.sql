SELECT payment_method, shipping_method, count(*) AS orders FROM shop_orders GROUP BY ALL
