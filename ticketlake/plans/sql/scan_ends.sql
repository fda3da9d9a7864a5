-- The page at which each sync's serial scan ends.
WITH states AS {{page_states}},
asked AS (SELECT sync_id, unnest(range(count(*) + 1)) AS page_no FROM states GROUP BY sync_id)
SELECT sync_id,
       min(page_no)::INT AS end_page,
       arg_min(coalesce(state, 'missing'), page_no) AS end_state,
       arg_min_null(http_status, page_no) AS end_status
FROM asked LEFT JOIN states USING (sync_id, page_no)
WHERE state IS DISTINCT FROM 'good'
GROUP BY sync_id
