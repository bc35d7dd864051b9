SELECT user_name, count(*) AS calls, sum(exec_ms)::DECIMAL(28, 3) AS total_ms, max(exec_ms) AS max_ms
FROM (SELECT DISTINCT * FROM query_log)
WHERE exec_ms IS NOT NULL AND NOT regexp_matches(query_text, '(?s)pg.stat')
GROUP BY ALL
