-- The converted records of the accepted pages.
WITH records AS (SELECT * FROM {{page_records}} WHERE accepted),
flat AS (SELECT * RENAME (id AS id_chamado), [sync_id, page_no, pos] AS arrival_id FROM {{page_fields}})
SELECT * FROM {{converted_fields}}
