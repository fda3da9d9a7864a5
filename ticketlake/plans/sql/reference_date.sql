SELECT id_chamado, coalesce(resolvido::DATE, aberto::DATE, DATE '1900-01-01') AS data_referencia FROM bronze_tickets
