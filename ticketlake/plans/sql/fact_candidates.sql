-- Every combination of a supporter entry in `entries` with the people rows of its three persons.
WITH status_labels (situacao, label) AS (
    VALUES (1, 'NOVO CHAMADO'), (2, 'CONCLUÍDO'), (3, 'RESOLVIDO'), (4, 'EM ANDAMENTO'),
           (5, 'AGUARDANDO SOLICITANTE'), (6, 'AGUARDANDO RESPONSÁVEL')
),
candidates AS (
    SELECT printf('%d-%d', id_chamado, coalesce(id_pessoa_apoio, 0)) AS id_fato_chamado, id_chamado, titulo,
           coalesce(resolvido::DATE, aberto::DATE, DATE '1900-01-01') AS data_referencia,
           TRY_CAST(regexp_extract(assunto_id, '^[+-]?\d+$') AS BIGINT) AS assunto_id, assunto_nome,
           situacao, coalesce(label, 'SITUAÇÃO DESCONHECIDA') AS situacao_nome,
           solicitante_id, coalesce(requester.nome_oficial, solicitante_nome) AS solicitante_nome,
           coalesce(requester.departamento_nome, 'Não Informado') AS departamento_solicitante_nome,
           responsavel_id, coalesce(assignee.nome_oficial, responsavel_nome) AS responsavel_nome,
           coalesce(assignee.departamento_nome, 'Não Informado') AS departamento_responsavel_nome,
           id_pessoa_apoio,
           if(id_pessoa_apoio IS NOT NULL,
              coalesce(supporter.nome_oficial, nome_pessoa_apoio, 'Nome não informado'), NULL) AS nome_apoio,
           if(id_pessoa_apoio IS NOT NULL,
              coalesce(supporter.departamento_nome, 'Departamento não informado'), NULL) AS departamento_apoio_nome,
           tipo_origem, (id_pessoa_apoio, nome_pessoa_apoio) AS entry
    FROM bronze_tickets JOIN entries USING (id_chamado)
    LEFT JOIN status_labels USING (situacao)
    LEFT JOIN people requester ON requester.id_pessoa = solicitante_id
    LEFT JOIN people assignee ON assignee.id_pessoa = responsavel_id
    LEFT JOIN people supporter ON supporter.id_pessoa = id_pessoa_apoio
    WHERE solicitante_id IS NOT NULL AND responsavel_id IS NOT NULL
      AND NOT list_has_any([solicitante_id, responsavel_id, id_pessoa_apoio], [1, 41])
)
SELECT *,
       count(*) OVER (PARTITION BY id_fato_chamado) > 1 AS repeated,
       (length(tipo_origem) > 100
              OR list_max([*COLUMNS('nome')].list_transform(lambda v: length(v))) > 255) IS TRUE AS overlong
FROM candidates
