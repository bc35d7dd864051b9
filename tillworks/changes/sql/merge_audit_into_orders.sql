WITH entries AS (
    SELECT audit_id, operation, TRY_CAST(if(operation = 'DELETE', old_data, new_data) AS JSON) AS image,
           TRY_CAST(regexp_extract(image->'id', '^-?\d+$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(image->'customer_id', '^-?\d+$') AS BIGINT) AS customer_id
    FROM audit_log
    WHERE table_name = 'orders' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
), deciding AS (
    SELECT * FROM entries
    WHERE order_id IS NOT NULL AND (operation = 'DELETE' OR customer_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY audit_id DESC) = 1
)
SELECT order_id, customer_id, order_date, status, total_amount, 'kept' AS action
FROM shop_orders ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT order_id, customer_id, try_strptime(image->>'order_date', '%Y-%m-%d %H:%M:%S'), image->>'status',
       TRY_CAST(round(TRY_CAST(image->>'total_amount' AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)),
       if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted')
FROM deciding
WHERE operation <> 'DELETE'
