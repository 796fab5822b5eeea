WITH windows AS (
    SELECT doc_id, place, n_words, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS content
    FROM $word_places
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (
        SELECT doc_id, place FROM windows WHERE place + 7 <= n_words
        QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
    ), range(8) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        len(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(list_distinct(words)) AS n_distinct_words,
        len(list_filter(words, lambda w: NOT regexp_matches(w, '\p{L}'))) AS n_letterless_words,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')))
            AS n_bullet_lines,
        len(list_filter(lines, lambda l: l LIKE '%...' OR l LIKE '%…')) AS n_ellipsis_lines,
        len(regexp_extract_all(text, '[#*$$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals
    FROM (
        SELECT *, list_filter(
            string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')
        ) AS lines
        FROM $document_words
    )
    LEFT JOIN repeats USING (doc_id)
),
ledger AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (100 * n_symbols > 25 * n_words)::INT
        + 8 * (100 * n_capitals > 40 * word_chars)::INT
        + 16 * (n_distinct_words < 100 AND n_distinct_words * n_distinct_words < 2 * n_words)::INT
        + 32 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
        + 64 * (100 * n_symbols > 10 * n_words)::INT
        + 128 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 256 * (100 * n_letterless_words > 20 * n_words)::INT
        + 512 * (100 * n_bullet_lines > 90 * n_lines)::INT
        + 1024 * (100 * n_ellipsis_lines > 30 * n_lines)::INT AS failure_bits
    FROM measured
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    failure_bits % 32 = 0 AND bit_count(failure_bits) <= 1 AS kept, 2 AS policy_version
FROM ledger
