SELECT responsavel_id, situacao, count(*) AS n_tickets, min(aberto) AS oldest_opened
FROM {{upsert_newest_wins}} WHERE situacao IN (1, 4, 5, 6) GROUP BY ALL
