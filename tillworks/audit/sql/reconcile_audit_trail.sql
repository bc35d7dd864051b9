WITH last_writes AS (
    SELECT * FROM (
        SELECT table_name, audit_id, operation = 'DELETE' AS is_delete,
               TRY_CAST(if(is_delete, old_data, new_data) AS JSON) AS image,
               TRY_CAST(regexp_extract(image->'id', '^-?\d+$') AS BIGINT) AS row_id
        FROM audit_log
        WHERE table_name IN ('orders', 'customers') AND operation IN ('INSERT', 'UPDATE', 'DELETE')
          AND row_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY audit_id DESC) = 1
), stored AS (
    SELECT 'orders' AS table_name, order_id AS row_id, to_json(shop_orders) AS state FROM shop_orders
    UNION ALL SELECT 'customers', customer_id, to_json(shop_customers) FROM shop_customers
), compared AS (
    SELECT * FROM last_writes LEFT JOIN stored USING (table_name, row_id)
), fields AS (
    SELECT *, json_extract(image, column_name) AS audited, json_extract(state, column_name) AS actual
    FROM (SELECT *, unnest(list_intersect(json_keys(image), json_keys(state))) AS column_name FROM compared)
    WHERE NOT is_delete
)
SELECT table_name, row_id, NULL AS column_name, audit_id, if(is_delete, 'not_deleted', 'missing') AS problem
FROM compared
WHERE is_delete = (state IS NOT NULL)
UNION ALL
SELECT table_name, row_id, column_name, audit_id, 'differs'
FROM fields
WHERE CASE WHEN json_type(actual) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(audited::VARCHAR AS DECIMAL(38, 18))
                IS DISTINCT FROM TRY_CAST(actual::VARCHAR AS DECIMAL(38, 18))
           WHEN column_name IN ('order_date', 'created_at', 'updated_at')
           THEN audited::VARCHAR IS DISTINCT FROM regexp_replace(actual::VARCHAR, '\.\d+', '')
           ELSE audited::VARCHAR IS DISTINCT FROM actual::VARCHAR
      END
