WITH suspects AS (
    SELECT DISTINCT exec_id, query_text, exec_ms,
           regexp_replace(query_text, $$'([^']|'')*'$$, '?', 'g') AS without_strings,
           regexp_replace(without_strings, '\$[0-9]+', '?', 'g') AS without_parameters,
           regexp_replace(without_parameters, '\b[0-9]+(\.[0-9]+)?', '?', 'g') AS without_numbers,
           trim(regexp_replace(without_numbers, '[[:space:]]+', ' ', 'g'), ' ') AS evenly_spaced,
           regexp_replace(evenly_spaced, '\?( *, *\?)+', '?', 'g') AS without_lists
    FROM query_log ANTI JOIN index_access USING (exec_id)
    WHERE exec_ms > 1000 AND NOT regexp_matches(query_text, '(?s)pg.stat')
)
SELECT translate(without_lists, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fingerprint,
       count(*) AS calls, count(DISTINCT query_text) AS variants, sum(exec_ms)::DECIMAL(28, 3) AS total_ms,
       sum(exec_ms)::DOUBLE / count(*) AS mean_ms, max(exec_ms) AS max_ms
FROM suspects
GROUP BY ALL
