SELECT shipping_method, sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value FROM shop_orders GROUP BY ALL
