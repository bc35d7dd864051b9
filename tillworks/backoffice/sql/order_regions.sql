SELECT order_id,
       (SELECT city FROM shop_customers WHERE shop_customers.customer_id = shop_orders.customer_id) AS city,
       (SELECT state FROM shop_customers WHERE shop_customers.customer_id = shop_orders.customer_id) AS state
FROM shop_orders
