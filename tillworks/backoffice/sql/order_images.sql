SELECT order_id,
       printf('{"id":%d,"customer_id":%d,"order_date":%s,"status":%s,"total_amount":%s}', order_id, customer_id,
              coalesce(strftime(order_date, '"%Y-%m-%d %H:%M:%S"'), 'null'), coalesce(to_json(status)::TEXT, 'null'),
              coalesce(total_amount::TEXT, 'null')) AS image
FROM shop_orders
