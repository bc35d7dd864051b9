WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_name IS NULL OR email IS NULL THEN 'not_null'
                WHEN length(customer_name) > 255 OR length(email) > 255 OR length(city) > 100
                  OR length(phone) > 50 OR length(state) > 50 OR length(zip_code) > 20 THEN 'too_long'
           END AS fault
    FROM customer_intake
), judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN email IN (SELECT email FROM shop_customers)
                  OR row_number() OVER (PARTITION BY email, fault ORDER BY intake_id) > 1 THEN 'duplicate'
                ELSE 'loaded'
           END AS outcome
    FROM checked
)
SELECT intake_id, outcome,
       (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY intake_id) AS customer_id,
       email, 'USA' AS country, received_at AS created_at
FROM judged
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT intake_id, outcome, email FROM judged WHERE outcome <> 'loaded'
