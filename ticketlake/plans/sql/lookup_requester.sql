SELECT id_chamado, solicitante_id,
       nome_oficial AS requester_nome_oficial, people.departamento_nome AS requester_departamento_nome
FROM bronze_tickets LEFT JOIN people ON id_pessoa = solicitante_id
