WITH mentions (id_chamado, id_pessoa, name, role) AS (
    SELECT id_chamado, solicitante_id, solicitante_nome, 'requester' FROM bronze_tickets
    UNION ALL SELECT id_chamado, responsavel_id, responsavel_nome, 'assignee' FROM bronze_tickets
    UNION ALL SELECT id_chamado, id_pessoa_apoio, nome_pessoa_apoio, 'supporter' FROM {{ticket_supporters}}
)
SELECT id_pessoa,
       count(DISTINCT id_chamado) FILTER (role = 'requester') AS as_requester,
       count(DISTINCT id_chamado) FILTER (role = 'assignee') AS as_assignee,
       count(DISTINCT id_chamado) FILTER (role = 'supporter') AS as_supporter,
       first(name ORDER BY n DESC, name) FILTER (name <> '') AS suggested_name
FROM (SELECT *, count(*) OVER (PARTITION BY id_pessoa, name) AS n FROM mentions ANTI JOIN people USING (id_pessoa))
WHERE id_pessoa IS NOT NULL
GROUP BY id_pessoa
