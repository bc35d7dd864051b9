-- Each completed order with its line totals, its customer's name and their number of earlier orders.
-- No task gets all the orders of a busy account, even if they share one time. Orders are dealt out by a salt, and
-- running sums go over counts: inside each minute of a customer's history, and then over the minutes.
-- Each figure is attached by a left join on all keys of an aggregate, which Spark drops if the figure is not read.
CREATE OR REPLACE TEMPORARY VIEW order_analysis AS
WITH dealt AS (
    SELECT *, pmod(hash(order_id), 4096) AS salt,
           unix_date(CAST(order_date AS DATE)) * 1440L + hour(order_date) * 60 + minute(order_date) AS slice
    FROM shop_orders
), moments AS (
    SELECT customer_id, slice, order_date, salt,
           sum(count(*)) OVER (PARTITION BY customer_id, slice ORDER BY order_date)
               - sum(count(*)) OVER (PARTITION BY customer_id, slice ORDER BY order_date RANGE CURRENT ROW)
               AS earlier_in_slice
    FROM dealt
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, slice, order_date, salt
), slices AS (
    SELECT customer_id, slice, sum(count(*)) OVER (PARTITION BY customer_id ORDER BY slice) - count(*) AS before_slice
    FROM dealt
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, slice
), earlier AS (
    SELECT customer_id, slice, order_date, salt, max(before_slice + earlier_in_slice) AS earlier_orders
    FROM moments JOIN slices USING (customer_id, slice)
    GROUP BY customer_id, slice, order_date, salt
), names AS (
    SELECT customer_id, salt, max(customer_name) AS customer_name
    FROM (SELECT DISTINCT customer_id, salt FROM dealt WHERE status = 'completed')
    JOIN shop_customers USING (customer_id)
    GROUP BY customer_id, salt
), lines AS (
    SELECT order_id, count(*) AS item_count, sum(quantity) AS total_items
    FROM shop_order_items
    GROUP BY order_id
)
SELECT order_id, customer_id, total_amount, zeroifnull(item_count) AS item_count, total_items, customer_name,
       zeroifnull(earlier_orders) AS previous_orders
FROM dealt
LEFT JOIN earlier USING (customer_id, slice, order_date, salt)
LEFT JOIN names USING (customer_id, salt)
LEFT JOIN lines USING (order_id)
WHERE status = 'completed'
