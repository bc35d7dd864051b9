WITH runs AS (
    SELECT DISTINCT exec_id, started_at, started_at + to_microseconds((exec_ms * 1000)::BIGINT) AS ended_at
    FROM query_log
    WHERE exec_ms > 0
), starts AS (
    SELECT this.started_at, count(*) AS running
    FROM runs this JOIN runs other ON other.started_at <= this.started_at AND this.started_at < other.ended_at
    GROUP BY this.exec_id, this.started_at
)
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS started, max(running) AS peak_running,
       first(started_at ORDER BY running DESC, started_at) AS peak_at
FROM starts
GROUP BY ALL
