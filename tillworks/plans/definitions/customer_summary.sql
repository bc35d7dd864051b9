-- Every customer record with its lifetime order figures.
CREATE OR REPLACE TEMPORARY VIEW customer_summary AS
WITH totals AS (
    SELECT customer_id, count(*) AS order_count, count(total_amount) AS amount_count,
           sum(total_amount) AS total_spent, max(order_date) AS last_order, min(order_date) AS first_order
    FROM shop_orders
    GROUP BY customer_id
)
SELECT shop_customers.*, zeroifnull(order_count) AS order_count, total_spent, last_order, first_order,
       try_divide(double(total_spent), amount_count) AS avg_order_value
FROM shop_customers LEFT JOIN totals USING (customer_id)
