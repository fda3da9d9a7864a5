SELECT sync_id, end_page::BIGINT AS pages_released,
       coalesce(sum(n_records) FILTER (page_no >= 0 AND page_no < end_page), 0)::BIGINT AS records_released,
       count(*) FILTER (state = 'good') - end_page AS pages_held,
       CASE end_state WHEN 'empty' THEN 'finished' WHEN 'missing' THEN 'waiting' ELSE 'failed' END AS sync_state
FROM {{scan_ends}} JOIN {{page_states}} USING (sync_id)
GROUP BY sync_id, end_page, end_state
