WITH persons AS (SELECT id_chamado, element.value->'pessapoiooa' AS person FROM {{parsed_lists}},
       json_each(supporters) element),
entries AS (
    SELECT DISTINCT id_chamado, TRY_CAST(regexp_extract(person->>'id', '^[+-]?\d+$') AS BIGINT) AS id_pessoa_apoio,
           person->>'nome' AS nome_pessoa_apoio
    FROM bronze_tickets LEFT JOIN persons USING (id_chamado)
)
SELECT * EXCLUDE (entry, repeated, overlong) FROM {{fact_candidates}} WHERE NOT repeated AND NOT overlong
