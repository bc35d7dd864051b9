WITH deciding AS (
    SELECT audit_id, operation, TRY_CAST(if(operation = 'DELETE', old_data, new_data) AS JSON) AS image,
           TRY_CAST(regexp_extract(image->'id', '^-?\d+$') AS BIGINT) AS customer_id
    FROM audit_log
    WHERE table_name = 'customers' AND operation IN ('INSERT', 'UPDATE', 'DELETE') AND customer_id IS NOT NULL
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY customer_id)
)
SELECT customer_id, customer_name, email, phone, city, NULL::BIGINT AS last_audit_id
FROM shop_customers ANTI JOIN deciding USING (customer_id)
UNION ALL
SELECT customer_id, image->>'customer_name', image->>'email', image->>'phone', image->>'city', audit_id
FROM deciding
WHERE operation <> 'DELETE'
