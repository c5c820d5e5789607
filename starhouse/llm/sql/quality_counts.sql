WITH windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, phrase) AS times
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[at_word:at_word + 2] FOR at_word IN range(1, len(words) - 1)]) AS phrase
        FROM document_words
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated FROM windows, range(3) AS steps(step) WHERE times > 1 GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
