WITH latest AS (
    SELECT * EXCLUDE (arrival_id, received_at)
             REPLACE (regexp_replace(avaliacaonota::VARCHAR, '\.0$', '') AS avaliacaonota)
    FROM {{normalize_missing}} WHERE id_chamado IS NOT NULL
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY id_chamado)
),
kept AS (
    SELECT * EXCLUDE (resolvido, concluido, avaliacaonota, situacao, ultimaalteracao,
                      responsavel_id, responsavel_nome, tipo_origem)
    FROM bronze_tickets
)
SELECT * FROM bronze_tickets ANTI JOIN latest USING (id_chamado)
UNION ALL BY NAME
SELECT * FROM latest LEFT JOIN kept USING (id_chamado)
