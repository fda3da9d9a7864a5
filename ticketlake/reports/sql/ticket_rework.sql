WITH versions AS (
    SELECT *, situacao IN (1, 4, 5, 6) AND lag(situacao) OVER ticket IN (2, 3) AS reopened,
           responsavel_id <> lag(responsavel_id IGNORE NULLS) OVER ticket AS handed_off,
           ultimaalteracao > min(ultimaalteracao) OVER (PARTITION BY id_chamado, responsavel_id) AS held_before
    FROM {{ticket_versions}} WINDOW ticket AS (PARTITION BY id_chamado ORDER BY ultimaalteracao)
)
SELECT id_chamado, count(*) FILTER (reopened) AS n_reopenings, count(*) FILTER (handed_off) AS n_handoffs,
       count(DISTINCT responsavel_id) AS n_assignees, count(*) FILTER (handed_off AND held_before) > 0 AS came_back
FROM versions GROUP BY id_chamado HAVING n_reopenings + n_handoffs > 0
