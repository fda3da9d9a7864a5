WITH RECURSIVE fields AS (
    SELECT sync_id, page_no, pos, member.key AS field_path, member.value, member.type
    FROM {{page_records}}, json_each(record) member
    WHERE accepted AND json_type(record) = 'OBJECT'
    UNION ALL
    SELECT sync_id, page_no, pos, field_path || '_' || member.key, member.value, member.type
    FROM (SELECT * FROM fields WHERE type = 'OBJECT') nested, json_each(nested.value) member
)
SELECT field_path,
       count(DISTINCT (sync_id, page_no, pos)) AS n_records,
       count(*) FILTER (type = 'NULL') AS n_null,
       count(DISTINCT sync_id) AS n_syncs, min(sync_id) AS first_sync_id, max(sync_id) AS last_sync_id,
       lower(field_path) IN (SELECT column_name FROM (DESCRIBE bronze_tickets) UNION ALL SELECT 'id') AS is_known
FROM fields WHERE type <> 'OBJECT' GROUP BY field_path
