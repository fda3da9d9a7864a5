SELECT departamento_solicitante_nome, departamento_responsavel_nome,
       count(DISTINCT id_chamado) AS n_tickets,
       count(DISTINCT id_chamado) FILTER (id_pessoa_apoio IS NOT NULL) AS n_supported,
       count(DISTINCT id_chamado) FILTER (departamento_apoio_nome <> departamento_responsavel_nome) AS n_outside_help,
       n_tickets / sum(n_tickets) OVER (PARTITION BY departamento_solicitante_nome) AS ticket_share
FROM {{silver_fact}} GROUP BY departamento_solicitante_nome, departamento_responsavel_nome
