-- Works cell by cell: the last record whose sync supplies a column decides it, else the stored row.
WITH staged AS {{staged_records}},
loaded AS (SELECT * FROM staged WHERE sync_id NOT IN (SELECT arrival_id[1] FROM {{staging_violations}})),
supplied AS {{supplied_fields}},
cells AS (
    SELECT id_chamado, name, to_json(loaded) -> name AS content, [1] || arrival_id AS arrival
    FROM loaded JOIN supplied USING (sync_id)
    UNION ALL
    SELECT id_chamado, cell.key, cell.value, [0] FROM bronze_tickets, json_each(to_json(bronze_tickets)) cell
),
tickets AS (
    SELECT json_group_object(name, content) AS ticket
    FROM (SELECT id_chamado, name, arg_max_null(content, arrival) AS content FROM cells GROUP BY ALL)
    GROUP BY id_chamado
)
SELECT unnest(json_transform(ticket, '{
    "id_chamado": "BIGINT", "titulo": "TEXT", "apoio": "TEXT", "etiqueta": "TEXT", "tipo": "INT",
    "aberto": "TIMESTAMP", "resolvido": "TIMESTAMP", "concluido": "TIMESTAMP",
    "resolverplanejado": "TIMESTAMP", "resolverestipulado": "TIMESTAMP",
    "avaliacaonota": "TEXT", "avaliacaoobservacao": "TEXT", "situacao": "INT",
    "primeirainteracao": "TIMESTAMP", "ultimaalteracao": "TIMESTAMP",
    "countinteracaopublico": "INT", "countinteracaointerno": "INT",
    "solicitante_id": "BIGINT", "solicitante_nome": "TEXT", "responsavel_id": "BIGINT", "responsavel_nome": "TEXT",
    "unidade_id": "BIGINT", "unidade_nome": "TEXT", "departamento_id": "TEXT", "departamento_nome": "TEXT",
    "assunto_id": "TEXT", "assunto_nome": "TEXT", "tipo_origem": "TEXT"}'))
FROM tickets
