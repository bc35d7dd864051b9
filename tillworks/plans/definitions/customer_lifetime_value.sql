-- Past spend plus two more years at the customer's yearly order rate and mean amount; 0 without amounts.
-- Called on a column of ids, it is planned as one aggregate over the orders and one join.
CREATE OR REPLACE TEMPORARY FUNCTION customer_lifetime_value(id BIGINT)
RETURNS DOUBLE
RETURN coalesce((
    SELECT max(spent + try_divide(spent, amount_count) * (order_count / greatest(whole_years, 1) * 2))
    FROM (
        SELECT customer_id, count(*) AS order_count, count(total_amount) AS amount_count,
               double(sum(total_amount)) AS spent,
               -- From its sixth character on, a timestamp's text is its month, day and time.
               year(max(order_date)) - year(min(order_date))
                   - int(substr(string(max(order_date)), 6) < substr(string(min(order_date)), 6)) AS whole_years
        FROM shop_orders
        GROUP BY customer_id
    )
    WHERE customer_id = id
), 0)
