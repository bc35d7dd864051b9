WITH dated AS (
    SELECT customer_id, order_date, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::TIMESTAMP AS cohort_month
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
