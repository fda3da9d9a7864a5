-- Both lists of every ticket as JSON arrays, with legacy text rewritten token by token; null if unreadable.
WITH rewritten AS (
    SELECT id_chamado, TRY_CAST(array_to_string(list_transform(
        regexp_extract_all(COLUMNS('^(apoio|etiqueta)$'), $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|\w+|.$$),
        lambda token: CASE
            WHEN token IN ('True', 'False') THEN lower(token)
            WHEN token = 'None' THEN 'null'
            WHEN token LIKE $$'%'$$ THEN '"' || replace(replace(token[2:-2], $$\'$$, $$'$$), '"', '\"') || '"'
            ELSE token END), '') AS JSON)
    FROM bronze_tickets
)
SELECT id_chamado,
       CASE WHEN json_type(apoio) = 'ARRAY' THEN apoio END AS supporters,
       CASE WHEN json_type(etiqueta) = 'ARRAY' THEN etiqueta END AS tags
FROM rewritten
