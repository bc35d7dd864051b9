WITH units (exponent, unit) AS (VALUES (0, 'bytes'), (1, 'kB'), (2, 'MB'), (3, 'GB'), (4, 'TB'), (5, 'PB'))
SELECT *,
       (SELECT arg_min(round(size_bytes / 1024 ** exponent)::BIGINT || ' ' || unit, exponent)
        FROM units WHERE abs(round(size_bytes / 1024 ** exponent)) < 10240) AS size
FROM (SELECT schemaname, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes FROM storage_files GROUP BY ALL)
