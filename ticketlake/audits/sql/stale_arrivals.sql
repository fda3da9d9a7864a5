SELECT arrival_id, id_chamado, ultimaalteracao,
       max(ultimaalteracao) OVER (ticket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_known,
       date_sub('second', ultimaalteracao, newest_known) AS seconds_behind,
       lead(arrival_id) OVER ticket IS NULL AS is_last
FROM (SELECT * FROM bronze_tickets UNION ALL BY NAME SELECT * FROM ticket_updates)
WHERE id_chamado IS NOT NULL
WINDOW ticket AS (PARTITION BY id_chamado ORDER BY arrival_id NULLS FIRST)
QUALIFY ultimaalteracao < newest_known
