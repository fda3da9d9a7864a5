SELECT DISTINCT * FROM bronze_tickets JOIN {{explode_json_outer}} USING (id_chamado)
