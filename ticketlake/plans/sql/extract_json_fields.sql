SELECT id_chamado, element.key::INT AS pos,
       TRY_CAST(regexp_extract(element.value->>'$.pessoa.id', '^[+-]?\d+$') AS BIGINT) AS id_pessoa_apoio,
       element.value->>'$.pessoa.nome' AS nome_pessoa_apoio
FROM {{parsed_lists}}, json_each(supporters) element
