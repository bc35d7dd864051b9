-- How regularly each customer orders and how much the amounts vary.
CREATE OR REPLACE TEMPORARY VIEW customer_order_patterns AS
WITH activity AS (
    SELECT customer_id,
           count(*) AS orders,
           bigint(size(collect_set(trunc(CAST(order_date AS DATE), 'month')))) AS months,
           bigint(size(collect_set(trunc(CAST(order_date AS DATE), 'week')))) AS weeks,
           try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value,
           stddev_samp(total_amount) AS order_value_stddev,
           max(order_date) AS last_order_date,
           min(order_date) AS first_order_date
    FROM shop_orders
    GROUP BY customer_id
)
SELECT customer_id, customer_name,
       zeroifnull(months) AS active_months, zeroifnull(weeks) AS active_weeks, zeroifnull(orders) AS total_orders,
       avg_order_value, order_value_stddev, last_order_date, first_order_date
FROM shop_customers LEFT JOIN activity USING (customer_id)
