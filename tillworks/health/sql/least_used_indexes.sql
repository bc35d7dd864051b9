WITH units (exponent, unit) AS (
    VALUES (0, 'bytes'), (1, 'kB'), (2, 'MB'), (3, 'GB'), (4, 'TB'), (5, 'PB')
), used AS (
    SELECT index_catalog.*, count(DISTINCT scan_id) AS idx_scan
    FROM index_catalog LEFT JOIN index_access USING (schemaname, indexname)
    GROUP BY ALL
)
SELECT * EXCLUDE (index_id, size_bytes),
       (SELECT arg_min(round(size_bytes / 1024 ** exponent)::BIGINT || ' ' || unit, exponent)
        FROM units WHERE abs(round(size_bytes / 1024 ** exponent)) < 10240) AS index_size
FROM used
ORDER BY idx_scan, index_id
LIMIT 10
