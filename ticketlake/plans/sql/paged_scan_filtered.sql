WITH ticket_pages AS (SELECT * FROM main.ticket_pages WHERE filters = 'situacao=4'),
requests AS (SELECT sync_id, end_page, unnest(range(end_page + 1))::INT AS page_no FROM {{scan_ends}})
SELECT sync_id, page_no,
       'limit=100&situacao=4&start=' || page_no AS request_query,
       CASE WHEN page_no < end_page THEN n_records ELSE 0 END AS n_records
FROM requests LEFT JOIN {{page_states}} USING (sync_id, page_no)
