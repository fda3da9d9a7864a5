SELECT id_fato_chamado, id_pessoa_apoio, nome_apoio, departamento_apoio_nome FROM {{silver_fact}}
