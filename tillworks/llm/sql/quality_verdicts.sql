WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) AS occurrences
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM windows WHERE occurrences > 1)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), normalized AS (
    SELECT doc_id, source, host_documents,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS tokens
    FROM (
        SELECT *, unnest(string_split(text, chr(10))) AS line
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS host_documents FROM documents)
    )
    WHERE len(tokens) > 0
), judged AS (
    SELECT doc_id, len(tokens) AS size, count(DISTINCT doc_id) OVER (PARTITION BY source, tokens) AS frequency,
           frequency > 100 OR (frequency > 3 AND frequency > 0.02 * host_documents) AS frequent
    FROM normalized
), boilerplate AS (
    SELECT doc_id, count(*) FILTER (frequent) AS removed_lines,
           coalesce(sum(size) FILTER (frequent), 0) AS removed_words,
           sum(size) - removed_words < greatest(25, 0.5 * sum(size)) AS is_depleted
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND NOT coalesce(is_depleted, true) AS kept, coalesce(is_depleted, true) AS depleted,
       coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id) LEFT JOIN boilerplate USING (doc_id)
