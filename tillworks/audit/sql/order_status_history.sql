WITH writes AS (
    SELECT audit_id, logged_at, operation = 'DELETE' AS is_deleted,
           TRY_CAST(if(is_deleted, old_data, new_data) AS JSON) AS image,
           TRY_CAST(regexp_extract(image->'id', '^-?\d+$') AS BIGINT) AS order_id,
           if(is_deleted, NULL, image->>'status') AS status
    FROM audit_log
    WHERE table_name = 'orders' AND operation IN ('INSERT', 'UPDATE', 'DELETE') AND order_id IS NOT NULL
), starts AS (
    SELECT * FROM writes
    WINDOW history AS (PARTITION BY order_id ORDER BY audit_id)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER history OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT order_id, audit_id AS first_audit_id, status, is_deleted, logged_at AS valid_from,
       lead(logged_at) OVER history AS valid_to, lead(audit_id) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY audit_id)
