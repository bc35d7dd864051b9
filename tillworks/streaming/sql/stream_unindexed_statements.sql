SELECT query_log.exec_id, started_at, exec_ms, count(DISTINCT scan_id) AS index_scans,
       (index_scans = 0 AND exec_ms > 1000) IS TRUE AS slow_unindexed
FROM query_log
LEFT JOIN index_access ON index_access.exec_id = query_log.exec_id
                      AND scanned_at BETWEEN started_at AND started_at + INTERVAL 10 MINUTE
GROUP BY query_log.exec_id, started_at, exec_ms
