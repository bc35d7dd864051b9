SELECT payment_method, stddev_samp(total_amount) AS order_value_stddev FROM shop_orders GROUP BY ALL
