-- The flattened text fields of the JSON records in `records`.
SELECT *,
       record->>'id' AS id, record->>'titulo' AS titulo, record->>'apoio' AS apoio,
       record->>'etiqueta' AS etiqueta, record->>'tipo' AS tipo, record->>'aberto' AS aberto,
       record->>'resolvido' AS resolvido, record->>'concluido' AS concluido,
       record->>'resolverPlanejado' AS resolverplanejado, record->>'resolverEstipulado' AS resolverestipulado,
       record->>'avaliacaoNota' AS avaliacaonota, record->>'avaliacaoObservacao' AS avaliacaoobservacao,
       record->>'situacao' AS situacao, record->>'primeiraInteracao' AS primeirainteracao,
       record->>'ultimaAlteracao' AS ultimaalteracao,
       record->>'countInteracaoPublico' AS countinteracaopublico,
       record->>'countInteracaoInterno' AS countinteracaointerno,
       record->>'$.solicitante.id' AS solicitante_id, record->>'$.solicitante.nome' AS solicitante_nome,
       record->>'$.responsavel.id' AS responsavel_id, record->>'$.responsavel.nome' AS responsavel_nome,
       record->>'$.unidade.id' AS unidade_id, record->>'$.unidade.nome' AS unidade_nome,
       record->>'$.departamento.id' AS departamento_id, record->>'$.departamento.nome' AS departamento_nome,
       record->>'$.assunto.id' AS assunto_id, record->>'$.assunto.nome' AS assunto_nome
FROM records
