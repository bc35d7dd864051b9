WITH customer_copies AS (
    SELECT (SELECT max(customer_id) FROM shop_customers) + row_number() OVER (ORDER BY customer_id) AS new_id,
           customer_id
    FROM (
        SELECT customer_id FROM shop_customers
        WHERE greatest(length(customer_name) - 251, length(email) - 251, length(city) - 100, length(phone) - 50,
                       length(state) - 50, length(zip_code) - 20) <= 0
          AND 'dup_' || email NOT IN (SELECT email FROM shop_customers)
        QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id) = 1
    )
), newcomers AS (
    SELECT min(intake_id) AS intake_id FROM customer_intake
    WHERE customer_name IS NOT NULL AND email IS NOT NULL
      AND greatest(length(customer_name) - 255, length(email) - 255, length(city) - 100, length(phone) - 50,
                   length(state) - 50, length(zip_code) - 20) <= 0
      AND email NOT IN (SELECT email FROM shop_customers WHERE customer_name NOT LIKE '%_dup')
    GROUP BY email
)
SELECT 'customers' AS table_name, new_id, 1 AS job, customer_id AS source_id, false AS still_stored FROM customer_copies
UNION ALL
SELECT 'customers', (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + (SELECT count(*) FROM customer_copies)
           + row_number() OVER (ORDER BY intake_id), 3, intake_id, true
FROM newcomers
UNION ALL
SELECT 'orders', max(order_id) OVER () + row_number() OVER (ORDER BY order_id), 1, order_id, false FROM shop_orders
UNION ALL
SELECT 'orders', (SELECT max(order_id) + count(*) FROM shop_orders) + row_number() OVER (ORDER BY order_id),
       3, order_id, true
FROM shop_orders WHERE notes IS DISTINCT FROM 'DELETED ROW FOR BLOAT'
