SELECT id_chamado,
       CASE WHEN solicitante_id IS NULL THEN 'no_requester' WHEN solicitante_id IN (1, 41) THEN 'excluded_requester'
            WHEN responsavel_id IS NULL THEN 'no_assignee' WHEN responsavel_id IN (1, 41) THEN 'excluded_assignee'
            WHEN id_chamado NOT IN (SELECT id_chamado FROM {{exclude_ids_keep_null}}) THEN 'only_excluded_supporters'
            ELSE 'withheld' END AS reason
FROM bronze_tickets ANTI JOIN {{silver_fact}} USING (id_chamado)
