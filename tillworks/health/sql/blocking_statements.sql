WITH RECURSIVE heads AS (
    SELECT DISTINCT exec_id AS head,
           regexp_replace(query_text, $$'([^']|'')*'$$, '?', 'g') AS without_strings,
           regexp_replace(without_strings, '\$[0-9]+', '?', 'g') AS without_parameters,
           regexp_replace(without_parameters, '\b[0-9]+(\.[0-9]+)?', '?', 'g') AS without_numbers,
           trim(regexp_replace(without_numbers, '[[:space:]]+', ' ', 'g'), ' ') AS evenly_spaced,
           regexp_replace(evenly_spaced, '\?( *, *\?)+', '?', 'g') AS without_lists
    FROM query_log
    WHERE query_text IS NOT NULL AND blocked_by IS NULL
), waiters (head, waiter, depth) AS (
    SELECT head, head, 0::BIGINT FROM heads
    UNION
    SELECT head, exec_id, depth + 1 FROM waiters JOIN query_log ON blocked_by = waiter
)
SELECT translate(without_lists, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fingerprint,
       count(DISTINCT head) AS blocking_executions, count(*) AS blocked_executions, max(depth) AS longest_chain
FROM waiters JOIN heads USING (head)
WHERE depth > 0
GROUP BY ALL
