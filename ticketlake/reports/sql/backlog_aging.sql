SELECT unidade_id, count(*) FILTER (days <= 7) AS n_week, count(*) FILTER (days BETWEEN 8 AND 30) AS n_month,
       count(*) FILTER (days BETWEEN 31 AND 90) AS n_quarter, count(*) FILTER (days > 90) AS n_older,
       count(*) FILTER (days IS NULL) AS n_undated,
       first(id_chamado ORDER BY aberto, id_chamado) FILTER (days IS NOT NULL) AS oldest_ticket
FROM (SELECT *, DATE '2025-01-01' - aberto::DATE AS days FROM bronze_tickets WHERE situacao IN (1, 4, 5, 6))
GROUP BY unidade_id
