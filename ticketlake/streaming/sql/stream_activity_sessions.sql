WITH changes AS (
    SELECT DISTINCT responsavel_id, id_chamado, ultimaalteracao FROM ticket_updates
    WHERE responsavel_id IS NOT NULL AND id_chamado IS NOT NULL AND ultimaalteracao IS NOT NULL
),
gaps AS (
    SELECT *, ultimaalteracao > lag(ultimaalteracao) OVER (PARTITION BY responsavel_id ORDER BY ultimaalteracao)
                                + INTERVAL 30 MINUTE AS after_gap
    FROM changes
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY responsavel_id ORDER BY ultimaalteracao)
           AS session_no FROM gaps
)
SELECT responsavel_id, min(ultimaalteracao) AS session_start, max(ultimaalteracao) AS session_end,
       count(*) AS n_changes, count(DISTINCT id_chamado) AS n_tickets
FROM numbered GROUP BY responsavel_id, session_no
