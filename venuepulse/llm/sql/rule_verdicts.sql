-- Every document's text measures, and the verdicts on the text and on its source.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
single_words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM single_words
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)
),
repeats AS (
    SELECT row_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT row_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (SELECT * FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, content) > 1)
    )
    GROUP BY row_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len(words) < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * len(words) AS base_failed
    FROM texts LEFT JOIN repeats USING (row_id)
),
hosts AS (
    SELECT host, count(*)::DOUBLE AS size, count_if(base_failed)::DOUBLE AS failures,
           sum(count_if(base_failed)) OVER () / sum(count(*)) OVER () AS mean
    FROM measured WHERE host IS NOT NULL GROUP BY host
),
spread AS (
    SELECT count(*) < 2 OR sum(size) = count(*) OR min(mean) IN (0, 1) AS is_unknown,
           (sum(size * (failures / size - mean) ** 2) / min(mean * (1 - mean)) - (count(*) - 1))
               / (sum(size) - sum(size * size) / sum(size) - (count(*) - 1)) AS correlation
    FROM hosts
),
rates AS (
    SELECT host, (failures + mean * strength) / (size + strength) AS host_failure_rate
    FROM (
        SELECT *, (
            SELECT CASE WHEN is_unknown THEN 2 WHEN correlation <= 0 THEN 10000
                        ELSE least(greatest(1 / correlation - 1, 2), 10000) END
            FROM spread
        ) AS strength
        FROM hosts
    )
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host, host_failure_rate
FROM measured LEFT JOIN rates USING (host)
