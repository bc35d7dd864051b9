WITH updates AS (
    SELECT audit_id, table_name, TRY_CAST(old_data AS JSON) AS old_image, TRY_CAST(new_data AS JSON) AS new_image
    FROM audit_log
    WHERE operation = 'UPDATE' AND json_type(old_image) = 'OBJECT' AND json_type(new_image) = 'OBJECT'
), fields AS (
    SELECT audit_id, field_name, table_name, (old_image->field_name)::TEXT AS was,
           (new_image->field_name)::TEXT AS became
    FROM (SELECT *, unnest(list_distinct(json_keys(old_image) || json_keys(new_image))) AS field_name FROM updates)
)
SELECT audit_id, field_name, table_name,
       CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM fields
WHERE NOT coalesce(TRY_CAST(was AS DECIMAL(38, 18)) = TRY_CAST(became AS DECIMAL(38, 18)), was = became, false)
