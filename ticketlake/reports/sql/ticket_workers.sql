-- The distinct assignee and supporters of every ticket in silver.
SELECT DISTINCT id_chamado, data_referencia, id_pessoa
FROM (SELECT *, unnest([responsavel_id, id_pessoa_apoio]) AS id_pessoa FROM {{silver_fact}})
WHERE id_pessoa IS NOT NULL
