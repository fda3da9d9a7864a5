SELECT * EXCLUDE (arrival_id, received_at)
FROM (SELECT * FROM bronze_tickets UNION ALL BY NAME SELECT * FROM ticket_updates)
WHERE id_chamado IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_chamado ORDER BY ultimaalteracao DESC NULLS LAST, arrival_id DESC NULLS LAST) = 1
