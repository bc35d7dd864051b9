WITH live_rows AS (
    SELECT row_key FROM row_changes
    WHERE row_key IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
    GROUP BY schemaname, tablename, row_key
    HAVING arg_max(operation, seq) <> 'DELETE'
)
SELECT 'dataset_size' AS report, 1::BIGINT AS row_count, coalesce(sum(size_bytes), 0)::BIGINT AS figure
FROM storage_files
UNION ALL
SELECT 'table_bloat', count(schemaname || tablename), (SELECT count(*) FROM live_rows)
FROM (SELECT schemaname, tablename FROM storage_files UNION SELECT schemaname, tablename FROM row_changes)
UNION ALL
SELECT 'slowest_queries', count(*), coalesce(sum(calls), 0)::BIGINT
FROM (
    SELECT count(*) AS calls FROM (SELECT DISTINCT * FROM query_log)
    WHERE exec_ms IS NOT NULL AND NOT regexp_matches(query_text, '(?s)pg.stat')
    GROUP BY query_text ORDER BY sum(exec_ms * 1000)::DOUBLE / count(*) DESC, query_text LIMIT 5
)
UNION ALL
SELECT 'least_used_indexes', count(*), coalesce(sum(scans), 0)::BIGINT
FROM (
    SELECT count(DISTINCT scan_id) AS scans FROM index_catalog LEFT JOIN index_access USING (schemaname, indexname)
    GROUP BY index_id ORDER BY scans LIMIT 10
)
