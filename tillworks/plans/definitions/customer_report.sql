-- Completed orders of the last days_back days per customer name, biggest spender first.
CREATE OR REPLACE TEMPORARY FUNCTION customer_report(days_back INT DEFAULT 90)
RETURNS TABLE
RETURN
SELECT customer_name,
       sum(order_count) AS total_orders,
       CAST(sum(spent) AS DECIMAL(20, 2)) AS total_spent,
       try_divide(double(sum(spent)), sum(amount_count)) AS avg_order,
       max(latest) AS last_order
FROM shop_customers
JOIN (
    SELECT customer_id, count(*) AS order_count, count(total_amount) AS amount_count,
           sum(total_amount) AS spent, max(order_date) AS latest
    FROM shop_orders
    WHERE status = 'completed' AND order_date > CAST(date_sub({run_date}, days_back) AS TIMESTAMP_NTZ)
    GROUP BY customer_id
) USING (customer_id)
GROUP BY customer_name
ORDER BY total_spent DESC NULLS FIRST, customer_name
