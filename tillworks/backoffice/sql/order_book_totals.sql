SELECT count(*) AS orders, sum(total_amount)::DECIMAL(20, 2) AS revenue FROM shop_orders
