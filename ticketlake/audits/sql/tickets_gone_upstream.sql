WITH full_syncs AS (
    SELECT sync_id FROM {{scan_ends}}
    WHERE end_page > 0 AND end_state = 'empty'
      AND sync_id NOT IN (SELECT sync_id FROM ticket_pages WHERE filters IS NOT NULL)
)
SELECT id_chamado, situacao, ultimaalteracao
FROM bronze_tickets
ANTI JOIN (SELECT id_chamado FROM {{paged_scan}} JOIN full_syncs USING (sync_id)) USING (id_chamado)
WHERE EXISTS (SELECT * FROM full_syncs)
