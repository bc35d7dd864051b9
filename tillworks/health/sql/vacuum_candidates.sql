WITH writes AS (
    SELECT DISTINCT *, seq = max(seq) OVER (PARTITION BY schemaname, tablename, row_key) AS is_last
    FROM row_changes
    WHERE row_key IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
), sizes AS (
    SELECT schemaname, tablename, sum(size_bytes) AS bytes FROM storage_files GROUP BY ALL
)
SELECT schemaname, tablename, count(*) FILTER (is_last) AS live_tuples, count(*) FILTER (NOT is_last) AS dead_tuples,
       (coalesce(bytes, 0) * dead_tuples // count(*))::BIGINT AS reclaimable_bytes
FROM writes LEFT JOIN sizes USING (schemaname, tablename)
WHERE operation <> 'DELETE'
GROUP BY schemaname, tablename, bytes
HAVING dead_tuples > 50 + 0.2 * live_tuples
