WITH converted_columns AS (
    SELECT unnest(['id_chamado', 'tipo', 'situacao', 'countinteracaopublico', 'countinteracaointerno',
                   'solicitante_id', 'responsavel_id', 'unidade_id', 'departamento_id', 'assunto_id',
                   'aberto', 'resolvido', 'concluido', 'resolverplanejado', 'resolverestipulado',
                   'primeirainteracao', 'ultimaalteracao']) AS column_name
),
records AS (
    SELECT arrival_id, to_json(sent) AS sent, to_json(stored) AS stored
    FROM {{rename_if_present}} sent JOIN {{normalize_tickets}} stored USING (arrival_id)
),
outcomes AS (
    SELECT column_name, sent->>column_name AS raw, (stored->>column_name) IS NOT NULL AS converted,
           count(arrival_id) AS n
    FROM converted_columns LEFT JOIN records ON true
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (raw IS NULL), 0)::BIGINT AS n_missing,
       coalesce(sum(n) FILTER (raw IS NOT NULL AND NOT converted), 0)::BIGINT AS n_lost,
       coalesce(sum(n) FILTER (converted), 0)::BIGINT AS n_converted,
       first(raw ORDER BY n DESC, raw) FILTER (raw IS NOT NULL AND NOT converted) AS top_lost
FROM outcomes GROUP BY column_name
