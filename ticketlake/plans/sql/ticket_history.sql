WITH starts AS (
    SELECT * FROM {{ticket_versions}}
    QUALIFY [situacao, responsavel_id] IS DISTINCT FROM
            lag([situacao, responsavel_id]) OVER (PARTITION BY id_chamado ORDER BY ultimaalteracao)
)
SELECT id_chamado, (row_number() OVER ticket)::INT AS period_no, situacao, responsavel_id,
       ultimaalteracao AS valid_from, lead(ultimaalteracao) OVER ticket AS valid_to
FROM starts
WINDOW ticket AS (PARTITION BY id_chamado ORDER BY ultimaalteracao)
