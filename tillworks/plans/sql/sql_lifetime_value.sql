WITH history AS (
    SELECT customer_id, count(order_id) AS placed, sum(total_amount)::DOUBLE AS spent, count(total_amount) AS priced,
           year(max(order_date)) - year(min(order_date))
               - (strftime(max(order_date), '%m%d%H%M%S%f') < strftime(min(order_date), '%m%d%H%M%S%f'))::INT AS years
    FROM shop_customers FULL JOIN shop_orders USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, coalesce(spent + spent / priced * (placed / greatest(years, 1)) * 2, 0) AS lifetime_value
FROM history
