SELECT *, printf('%d-%d', id_chamado, coalesce(id_pessoa_apoio, 0)) AS id_fato_chamado FROM {{ticket_supporters}}
