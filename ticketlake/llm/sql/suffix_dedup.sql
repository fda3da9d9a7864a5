WITH encoded AS (SELECT doc_id, hex(encode(text)) AS digits, strlen(text) AS n FROM documents),
places AS (SELECT *, unnest(range(n)) AS place FROM encoded),
bytes AS (
    SELECT doc_id, place, decode(encode(digits)[2 * place + 1 : 2 * place + 2]) AS byte,
        CASE WHEN place + 200 <= n THEN md5_number(encode(digits)[2 * place + 1 : 2 * place + 400]) END AS string
    FROM places),
judged AS (SELECT *, string IS NOT NULL AND count(*) OVER (PARTITION BY string) > 1 AS repeated FROM bytes),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed, count(byte) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
