WITH parts AS (
    SELECT DISTINCT id_chamado, data_referencia, unnest([solicitante_id, responsavel_id, id_pessoa_apoio]) AS id_pessoa,
           unnest(['requester', 'assignee', 'supporter']) AS role, 0 AS part
    FROM {{silver_fact}}
    UNION ALL
    SELECT *, 'worker', 1 / count(*) OVER (PARTITION BY id_chamado) FROM {{ticket_workers}}
)
SELECT id_pessoa, date_trunc('month', data_referencia)::DATE AS ref_month,
       count(*) FILTER (role = 'requester') AS n_requested, count(*) FILTER (role = 'assignee') AS n_assigned,
       count(*) FILTER (role = 'supporter') AS n_supported, sum(part) AS work_share
FROM parts WHERE id_pessoa IS NOT NULL GROUP BY ALL
