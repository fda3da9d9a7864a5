SELECT * EXCLUDE (received_at, solicitante, responsavel, unidade, departamento, assunto),
       solicitante.id AS solicitante_id, solicitante.nome AS solicitante_nome,
       responsavel.id AS responsavel_id, responsavel.nome AS responsavel_nome,
       unidade.id AS unidade_id, unidade.nome AS unidade_nome,
       departamento.id AS departamento_id, departamento.nome AS departamento_nome,
       assunto.id AS assunto_id, assunto.nome AS assunto_nome
FROM raw_tickets
