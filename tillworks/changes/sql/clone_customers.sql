WITH copies AS (
    SELECT * REPLACE (customer_name || '_dup' AS customer_name, 'dup_' || email AS email, 'USA' AS country,
                      TIMESTAMP '2025-06-18' AS created_at, TIMESTAMP '2025-06-18' AS updated_at)
    FROM shop_customers
), accepted AS (
    SELECT * FROM copies
    WHERE greatest(length(customer_name) - 255, length(email) - 255, length(city) - 100, length(phone) - 50,
                   length(state) - 50, length(zip_code) - 20) <= 0
      AND email NOT IN (SELECT email FROM shop_customers)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id) = 1
)
SELECT * FROM shop_customers
UNION ALL
SELECT * REPLACE ((SELECT max(customer_id) FROM shop_customers)
           + row_number() OVER (ORDER BY customer_id) AS customer_id)
FROM accepted
