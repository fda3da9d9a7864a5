SELECT id_fato_chamado, solicitante_nome, responsavel_nome FROM {{silver_fact}}
