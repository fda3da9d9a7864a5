WITH members (dimension, member_id, name, changed) AS (
    SELECT 'unidade', unidade_id::TEXT, unidade_nome, ultimaalteracao FROM bronze_tickets
    UNION ALL SELECT 'departamento', departamento_id, departamento_nome, ultimaalteracao FROM bronze_tickets
    UNION ALL SELECT 'assunto', assunto_id, assunto_nome, ultimaalteracao FROM bronze_tickets
)
SELECT dimension, member_id,
       first(name ORDER BY changed DESC NULLS LAST, name DESC) FILTER (name <> '') AS member_name,
       count(DISTINCT name) FILTER (name <> '') AS n_names, count(*) AS n_tickets
FROM members WHERE member_id IS NOT NULL GROUP BY dimension, member_id
