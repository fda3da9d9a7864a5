WITH latest AS (
    SELECT * EXCLUDE (arrival_id, received_at) FROM ticket_updates WHERE id_chamado IS NOT NULL
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY id_chamado)
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM bronze_tickets ANTI JOIN latest USING (id_chamado)
