SELECT id_chamado, responsavel_id,
       nome_oficial AS assignee_nome_oficial, people.departamento_nome AS assignee_departamento_nome
FROM bronze_tickets LEFT JOIN people ON id_pessoa = responsavel_id
