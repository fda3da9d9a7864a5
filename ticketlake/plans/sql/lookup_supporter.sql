SELECT id_chamado, id_pessoa_apoio,
       nome_oficial AS supporter_nome_oficial, departamento_nome AS supporter_departamento_nome
FROM {{ticket_supporters}} LEFT JOIN people ON id_pessoa = id_pessoa_apoio
