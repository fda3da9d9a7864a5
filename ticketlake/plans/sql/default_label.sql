SELECT id_fato_chamado, departamento_solicitante_nome, departamento_responsavel_nome FROM {{silver_fact}}
