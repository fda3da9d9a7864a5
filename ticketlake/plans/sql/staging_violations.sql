-- What keeps the rows in `staged` out of bronze.
SELECT arrival_id, 'id_chamado' AS column_name, 'null_key' AS violation, NULL::BIGINT AS found
FROM staged WHERE id_chamado IS NULL
UNION ALL
SELECT arrival_id, column_name, 'overflow', found
FROM (UNPIVOT staged ON tipo, situacao, countinteracaopublico, countinteracaointerno INTO NAME column_name VALUE found)
WHERE found NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT arrival_id, column_name, 'too_long', strlen(content)
FROM (UNPIVOT staged ON COLUMNS('^(titulo|apoio|etiqueta|avaliacao.*|.*_nome)$') INTO NAME column_name VALUE content)
WHERE strlen(content) > 65535
