SELECT *
FROM shop_orders
WINDOW account AS (PARTITION BY customer_id)
QUALIFY total_amount * count(total_amount) OVER account > sum(total_amount) OVER account
