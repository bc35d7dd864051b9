WITH writes AS (
    SELECT audit_id, table_name, operation, TRY_CAST(old_data AS JSON) AS old_image,
           TRY_CAST(new_data AS JSON) AS new_image,
           TRY_CAST(regexp_extract(if(operation = 'DELETE', old_image, new_image)->'id', '^-?\d+$') AS BIGINT) AS row_id
    FROM audit_log
    WHERE table_name IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE') AND row_id IS NOT NULL
), flattened AS (
    SELECT image,
           list((fullkey, coalesce(TRY_CAST(atom::TEXT AS DECIMAL(38, 18))::TEXT, atom::TEXT, type)) ORDER BY fullkey)
               AS leaves
    FROM (SELECT old_image AS image FROM writes UNION SELECT new_image FROM writes), json_tree(image)
    GROUP BY image
)
SELECT audit_id, table_name, row_id, lag(audit_id) OVER history AS previous_audit_id,
       CASE WHEN previous_audit_id IS NULL THEN NULL
            WHEN lag(operation) OVER history = 'DELETE' THEN if(operation = 'INSERT', NULL, 'write_after_delete')
            WHEN operation = 'INSERT' THEN 'insert_on_live'
            WHEN was.leaves IS DISTINCT FROM lag(became.leaves) OVER history THEN 'image_mismatch'
       END AS problem
FROM writes
LEFT JOIN flattened was ON was.image = old_image
LEFT JOIN flattened became ON became.image = new_image
WINDOW history AS (PARTITION BY table_name, row_id ORDER BY audit_id)
QUALIFY problem IS NOT NULL
