-- The JSON records of all good pages.
SELECT sync_id, page_no, page_no >= 0 AND page_no < end_page AS accepted,
       unnest(range(n_records))::INT AS pos,
       unnest(json_extract(page, '$.data[*]')) AS record
FROM {{page_states}} JOIN {{scan_ends}} USING (sync_id)
WHERE state = 'good'
