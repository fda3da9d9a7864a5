SELECT id_chamado, TRY_CAST(regexp_extract(element.value->>'id', '^[+-]?\d+$') AS BIGINT) AS tag_id,
       element.value->>'nome' AS tag_name, element.key::INT AS pos
FROM {{parsed_lists}}, json_each(tags) element
WHERE tag_id IS NOT NULL
QUALIFY pos = min(pos) OVER (PARTITION BY id_chamado, tag_id)
