SELECT logged_at::DATE AS day, user_name, table_name,
       count(*) FILTER (operation = 'INSERT') AS inserts,
       count(*) FILTER (operation = 'UPDATE') AS updates,
       count(*) FILTER (operation = 'DELETE') AS deletes,
       count(*) FILTER (operation = 'SELECT') AS selects,
       count(*) - inserts - updates - deletes - selects AS other_entries,
       count(DISTINCT coalesce(TRY_CAST(regexp_extract(TRY_CAST(new_data AS JSON)->'id', '^-?\d+$') AS BIGINT),
                               TRY_CAST(regexp_extract(TRY_CAST(old_data AS JSON)->'id', '^-?\d+$') AS BIGINT)))
                                   AS rows_touched
FROM audit_log
GROUP BY day, user_name, table_name
