WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS sequence
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
judged AS (SELECT *, count(sequence) OVER (PARTITION BY doc_id, sequence) > 1 AS repeated FROM windows),
covered AS (
    SELECT doc_id FROM judged QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)),
repeats AS (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words, len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
