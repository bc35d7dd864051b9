WITH winners AS (
    SELECT * FROM customer_intake
    WHERE length(customer_name) <= 255 AND length(email) <= 255
      AND (length(city) > 100 OR length(phone) > 50 OR length(state) > 50 OR length(zip_code) > 20) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY intake_id DESC) = 1
)
SELECT *, 'kept' AS action FROM shop_customers ANTI JOIN winners USING (email)
UNION ALL BY NAME
SELECT customer_id, winners.* EXCLUDE (intake_id, received_at), country, created_at,
       received_at AS updated_at, 'updated' AS action
FROM winners JOIN shop_customers USING (email)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY intake_id) AS customer_id,
       * EXCLUDE (intake_id, received_at), 'USA' AS country, received_at AS created_at,
       received_at AS updated_at, 'inserted' AS action
FROM winners ANTI JOIN shop_customers USING (email)
