-- Lifetime totals, per name, of the customers with more than three orders and one in the last 30 days.
CREATE OR REPLACE TEMPORARY FUNCTION recent_repeat_customers()
RETURNS TABLE
RETURN
SELECT customer_name, sum(orders) AS order_count, CAST(sum(spent) AS DECIMAL(20, 2)) AS total_spent
FROM shop_customers
JOIN (
    SELECT customer_id, count(*) AS orders, sum(total_amount) AS spent, max(order_date) AS latest
    FROM shop_orders
    GROUP BY customer_id
) USING (customer_id)
WHERE orders > 3 AND latest > CAST(date_sub({run_date}, 30) AS TIMESTAMP_NTZ)
GROUP BY customer_name
