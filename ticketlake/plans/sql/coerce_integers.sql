SELECT id_chamado, tipo, situacao, COLUMNS('^count|_id$') FROM {{normalize_tickets}}
