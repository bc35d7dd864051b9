WITH RECURSIVE executions AS (
    SELECT DISTINCT exec_id AS id, blocked_by FROM query_log
), walks (exec_id, reached, visited) AS (
    SELECT id, blocked_by, [id] FROM executions WHERE blocked_by IS NOT NULL
    UNION ALL
    SELECT exec_id, blocked_by, visited || [id]
    FROM walks JOIN executions ON id = reached
    WHERE blocked_by IS NOT NULL AND NOT list_contains(visited, id)
)
SELECT exec_id,
       CASE WHEN id IS NULL THEN 'unlogged' WHEN blocked_by IS NULL THEN 'resolved' ELSE 'deadlock' END AS outcome,
       if(blocked_by IS NULL, reached, NULL) AS root_exec_id,
       if(blocked_by IS NULL, len(visited), NULL) AS depth
FROM walks LEFT JOIN executions ON id = reached
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY exec_id)
