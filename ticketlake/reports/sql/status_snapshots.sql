WITH standings AS (
    SELECT instant::DATE AS snapshot_date, situacao, responsavel_id
    FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) months (instant)
    JOIN {{ticket_versions}} ON ultimaalteracao <= instant
    QUALIFY ultimaalteracao = max(ultimaalteracao) OVER (PARTITION BY instant, id_chamado)
)
SELECT snapshot_date, situacao, count(*) AS n_tickets, count(*) FILTER (responsavel_id IS NULL) AS n_unassigned,
       count(DISTINCT responsavel_id) AS n_assignees
FROM standings GROUP BY ALL
