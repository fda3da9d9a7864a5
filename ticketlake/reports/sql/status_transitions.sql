WITH stays AS (
    SELECT * FROM {{ticket_versions}}
    QUALIFY [situacao] IS DISTINCT FROM lag([situacao]) OVER (PARTITION BY id_chamado ORDER BY ultimaalteracao)
),
moves AS (
    SELECT id_chamado, situacao AS from_situacao, lead(situacao) OVER ticket AS to_situacao,
           date_sub('second', ultimaalteracao, lead(ultimaalteracao) OVER ticket) AS waited
    FROM stays WINDOW ticket AS (PARTITION BY id_chamado ORDER BY ultimaalteracao)
)
SELECT from_situacao, to_situacao, count(*) AS n_moves, count(DISTINCT id_chamado) AS n_tickets,
       avg(waited) AS mean_seconds, max(waited) AS max_seconds
FROM moves WHERE waited IS NOT NULL GROUP BY ALL
