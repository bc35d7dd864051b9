WITH entries AS (
    SELECT user_name, logged_at, operation,
           logged_at > lag(logged_at) OVER (PARTITION BY user_name ORDER BY logged_at) + INTERVAL 30 MINUTE AS resumes
    FROM audit_log
    WHERE user_name IS NOT NULL AND logged_at IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (resumes) OVER (PARTITION BY user_name ORDER BY logged_at) AS session_number
    FROM entries
)
SELECT user_name, session_number, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) FILTER (operation = 'SELECT') AS reads,
       count(*) FILTER (operation IN ('INSERT', 'UPDATE', 'DELETE')) AS writes
FROM numbered
GROUP BY ALL
