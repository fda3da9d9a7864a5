WITH staged AS {{staged_records}},
refused AS (SELECT DISTINCT arrival_id[1] AS sync_id, true AS is_refused FROM {{staging_violations}})
SELECT sync_id, end_page::BIGINT AS pages_fetched, count(pos) AS tickets_fetched,
       count(DISTINCT id_chamado) AS distinct_tickets,
       CASE WHEN is_refused THEN 0 ELSE count(pos) END AS rows_sent,
       CASE WHEN is_refused THEN 'refused' WHEN end_state <> 'empty' THEN 'cut_short'
            WHEN count(pos) = 0 THEN 'empty' ELSE 'complete' END AS outcome
FROM {{scan_ends}} LEFT JOIN staged USING (sync_id) LEFT JOIN refused USING (sync_id)
GROUP BY sync_id, end_page, end_state, is_refused
