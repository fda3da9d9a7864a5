-- One row per ticket and change time, the last to arrive.
SELECT id_chamado, ultimaalteracao, situacao, responsavel_id
FROM (SELECT * FROM bronze_tickets UNION ALL BY NAME SELECT * FROM ticket_updates)
WHERE id_chamado IS NOT NULL AND ultimaalteracao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_chamado, ultimaalteracao ORDER BY arrival_id DESC NULLS LAST) = 1
