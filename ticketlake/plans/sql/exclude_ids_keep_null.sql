SELECT * FROM {{ticket_supporters}} WHERE (id_pessoa_apoio IN (1, 41)) IS NOT TRUE
