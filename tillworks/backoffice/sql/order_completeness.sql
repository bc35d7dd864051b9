SELECT status, count(*) AS orders, count(order_date) AS dated, count(total_amount) AS priced,
       count(shipping_address) AS addressed
FROM shop_orders
GROUP BY ALL
