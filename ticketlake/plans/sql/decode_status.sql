WITH status_labels (situacao, label) AS (
    VALUES (1, 'NOVO CHAMADO'), (2, 'CONCLUÍDO'), (3, 'RESOLVIDO'), (4, 'EM ANDAMENTO'),
           (5, 'AGUARDANDO SOLICITANTE'), (6, 'AGUARDANDO RESPONSÁVEL')
)
SELECT id_chamado, situacao, coalesce(label, 'SITUAÇÃO DESCONHECIDA') AS situacao_nome
FROM bronze_tickets LEFT JOIN status_labels USING (situacao)
