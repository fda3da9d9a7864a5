WITH upserted AS {{upsert_by_key}},
roles AS (
    SELECT id_chamado, 'requester' AS role, solicitante_id AS id_pessoa FROM upserted
    UNION SELECT id_chamado, 'assignee', responsavel_id FROM upserted
    UNION SELECT id_chamado, 'supporter', id_pessoa_apoio
    FROM (WITH bronze_tickets AS (SELECT * FROM upserted) SELECT * FROM {{ticket_supporters}})
),
states AS (
    SELECT id_pessoa, '-infinity'::TIMESTAMP AS since, 0 AS arrival_id, min(departamento_nome) AS department
    FROM people GROUP BY id_pessoa
    UNION ALL
    SELECT id_pessoa, valid_from, arrival_id, if(removed, NULL, departamento_nome)
    FROM people_changes WHERE valid_from IS NOT NULL
),
moments AS (
    SELECT id_chamado, role, id_pessoa, coalesce(resolvido, aberto) AS as_of
    FROM roles JOIN upserted USING (id_chamado) WHERE id_pessoa IS NOT NULL
)
SELECT id_chamado, role, id_pessoa, as_of,
       arg_max_null(department, (since, arrival_id)) FILTER (since <= coalesce(as_of, '-infinity')) AS department_then,
       arg_max_null(department, (since, arrival_id)) AS department_now
FROM moments LEFT JOIN states USING (id_pessoa) GROUP BY ALL
