WITH totals AS (
    SELECT query_text, count(*) AS calls, (sum(exec_ms) * 1000)::HUGEINT AS microseconds
    FROM (SELECT DISTINCT * FROM query_log)
    WHERE exec_ms IS NOT NULL AND NOT regexp_matches(query_text, '(?s)pg.stat')
    GROUP BY ALL
)
SELECT left(query_text, 60) AS query_preview, calls,
       ((sign(microseconds) * ((abs(microseconds) + 5 * calls) // (10 * calls)))::BIGINT * 0.01)::DECIMAL(20, 2)
           AS avg_ms,
       round(microseconds::BIGINT * 0.001, 2)::DECIMAL(28, 2) AS total_ms
FROM totals
ORDER BY microseconds / calls DESC, query_text
LIMIT 5
