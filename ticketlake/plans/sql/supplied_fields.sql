-- The bronze columns that each sync of the records in `loaded` writes, among other field names.
SELECT DISTINCT sync_id, lower(unnest(['id_chamado', 'tipo_origem', field] || CASE json_type(record, path)
    WHEN 'NULL' THEN [field || '_id', field || '_nome']
    ELSE list_transform(json_keys(record, path), lambda member: field || '_' || member) END)) AS name
FROM (SELECT sync_id, record, field, '$."' || field || '"' AS path FROM loaded, unnest(json_keys(record)) keys (field))
