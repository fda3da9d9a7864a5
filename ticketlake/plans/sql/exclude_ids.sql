SELECT id_chamado, solicitante_id, responsavel_id FROM bronze_tickets
WHERE solicitante_id <> ALL ([1, 41]) AND responsavel_id <> ALL ([1, 41])
