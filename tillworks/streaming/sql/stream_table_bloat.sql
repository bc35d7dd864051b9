WITH writes AS (
    SELECT DISTINCT *, seq = max(seq) OVER (PARTITION BY schemaname, tablename, row_key) AS is_last
    FROM row_changes
    WHERE row_key IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT schemaname, tablename,
       count(*) FILTER (operation <> 'DELETE' AND is_last) AS live_tuples,
       count(*) FILTER (operation <> 'DELETE' AND NOT is_last) AS dead_tuples,
       (coalesce((20000 * dead_tuples + live_tuples) // nullif(2 * live_tuples, 0), 0) * 0.01)::DECIMAL(20, 2)
           AS dead_percentage
FROM writes
GROUP BY schemaname, tablename
