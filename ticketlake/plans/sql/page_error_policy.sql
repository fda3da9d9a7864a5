SELECT sync_id, end_page AS failed_page, end_status AS http_status, end_state AS reason,
       coalesce(sum(n_records) FILTER (page_no >= 0 AND page_no < end_page), 0)::BIGINT AS records_kept,
       coalesce(sum(n_records) FILTER (page_no > end_page AND state = 'good'), 0)::BIGINT AS records_stranded
FROM {{scan_ends}} JOIN {{page_states}} USING (sync_id)
WHERE end_state <> 'empty'
GROUP BY sync_id, end_page, end_status, end_state
