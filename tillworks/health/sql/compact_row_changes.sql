SELECT schemaname, tablename, row_key, seq, changed_at, operation,
       count(*) FILTER (operation <> 'DELETE') OVER same_row - 1 AS dropped_versions
FROM (SELECT DISTINCT * FROM row_changes)
WHERE row_key IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
WINDOW same_row AS (PARTITION BY schemaname, tablename, row_key)
QUALIFY seq = max(seq) OVER same_row AND operation <> 'DELETE'
