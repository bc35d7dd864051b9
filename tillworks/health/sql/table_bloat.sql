WITH units (exponent, unit) AS (
    VALUES (0, 'bytes'), (1, 'kB'), (2, 'MB'), (3, 'GB'), (4, 'TB'), (5, 'PB')
), writes AS (
    SELECT DISTINCT *, seq = max(seq) OVER (PARTITION BY schemaname, tablename, row_key) AS is_last
    FROM row_changes
    WHERE row_key IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
), versions AS (
    SELECT schemaname, tablename, count(*) FILTER (is_last) AS live, count(*) FILTER (NOT is_last) AS dead
    FROM writes
    WHERE operation <> 'DELETE'
    GROUP BY ALL
), sizes AS (
    SELECT schemaname, tablename, coalesce(sum(size_bytes), 0) AS bytes
    FROM (FROM storage_files UNION ALL BY NAME FROM row_changes)
    WHERE schemaname IS NOT NULL AND tablename IS NOT NULL
    GROUP BY ALL
)
SELECT schemaname, tablename,
       (SELECT arg_min(round(bytes / 1024 ** exponent)::BIGINT || ' ' || unit, exponent)
        FROM units WHERE abs(round(bytes / 1024 ** exponent)) < 10240) AS size,
       coalesce(live, 0) AS live_tuples,
       coalesce(dead, 0) AS dead_tuples,
       (coalesce((20000 * dead + live) // nullif(2 * live, 0), 0) * 0.01)::DECIMAL(20, 2) AS dead_percentage
FROM sizes LEFT JOIN versions USING (schemaname, tablename)
ORDER BY bytes DESC, schemaname, tablename
