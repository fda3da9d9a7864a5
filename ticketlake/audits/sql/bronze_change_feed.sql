WITH as_text AS (
    SELECT stored, id_chamado, COLUMNS(* EXCLUDE (stored, id_chamado))::VARCHAR
    FROM (SELECT true AS stored, * FROM bronze_tickets UNION ALL BY NAME SELECT false AS stored, *
           FROM {{upsert_by_key}})
),
cells AS (
    SELECT *, if(column_type = 'TIMESTAMP', left(content, 19), content) AS shown
    FROM (FROM as_text UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (stored, id_chamado)))))
    JOIN (DESCRIBE bronze_tickets) USING (column_name)
)
SELECT id_chamado, column_name, 'update' AS change_type, was.shown AS old_value, becomes.shown AS new_value
FROM cells was JOIN cells becomes USING (id_chamado, column_name)
WHERE was.stored AND NOT becomes.stored AND was.content IS DISTINCT FROM becomes.content
UNION ALL
SELECT DISTINCT id_chamado, 'id_chamado', 'insert', NULL, id_chamado::VARCHAR
FROM ticket_updates ANTI JOIN bronze_tickets USING (id_chamado)
WHERE id_chamado IS NOT NULL
