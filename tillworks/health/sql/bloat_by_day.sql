WITH writes AS (
    SELECT schemaname, tablename, changed_at::DATE AS day, operation <> 'DELETE' AS is_live,
           lag(is_live, 1, false) OVER (PARTITION BY schemaname, tablename, row_key ORDER BY seq) AS was_live
    FROM (SELECT DISTINCT * FROM row_changes)
    WHERE row_key IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT DISTINCT schemaname, tablename, day,
       count(*) OVER (PARTITION BY schemaname, tablename, day) AS writes,
       count(*) FILTER (is_live AND NOT was_live) OVER so_far
           - count(*) FILTER (was_live AND NOT is_live) OVER so_far AS live_tuples,
       count(*) FILTER (was_live) OVER so_far AS dead_tuples
FROM writes
WINDOW so_far AS (PARTITION BY schemaname, tablename ORDER BY day)
