WITH runs AS (
    SELECT DISTINCT exec_id, query_text, exec_ms::DECIMAL(19, 4) AS ms, started_at >= TIMESTAMP '2025-06-11' AS recent
    FROM query_log
    WHERE query_text IS NOT NULL AND exec_ms IS NOT NULL
), medians AS (
    SELECT query_text, count(*) FILTER (NOT recent) AS earlier_calls, count(*) FILTER (recent) AS recent_calls,
           median(ms) FILTER (NOT recent) AS earlier, median(ms) FILTER (recent) AS lately
    FROM runs
    GROUP BY ALL
)
SELECT query_text, earlier_calls, recent_calls, earlier::DOUBLE AS earlier_median_ms,
       lately::DOUBLE AS recent_median_ms,
       lately::DOUBLE / earlier::DOUBLE AS slowdown
FROM medians
WHERE earlier_calls >= 5 AND recent_calls >= 5 AND earlier > 0 AND lately > 2 * earlier
