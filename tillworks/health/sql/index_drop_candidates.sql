SELECT indexname, tablename, size_bytes, count(DISTINCT scan_id) AS idx_scan, count(DISTINCT exec_id) AS executions,
       max(scanned_at) AS last_scan
FROM index_catalog LEFT JOIN index_access USING (schemaname, indexname)
WHERE schemaname = 'public' AND (length(indexname) < 5 OR right(indexname, 4) <> 'pkey')
GROUP BY ALL
