WITH history AS (
    SELECT state, count(order_id) AS placed, sum(total_amount)::DOUBLE AS spent, count(total_amount) AS priced,
           year(age(max(order_date), min(order_date))) AS years
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY customer_id, state
)
SELECT state, coalesce(sum(spent + spent / priced * (placed / greatest(years, 1)) * 2), 0) AS lifetime_value
FROM history
GROUP BY ALL
