-- Every distinct page with its state and number of records.
WITH parsed AS (
    SELECT DISTINCT sync_id, page_no, filters, http_status, TRY_CAST(body AS JSON) AS page FROM ticket_pages
)
SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_array_length(page, '$.data') > 0 THEN 'good'
            ELSE 'empty' END AS state,
       coalesce(json_array_length(page, '$.data'), 0)::BIGINT AS n_records
FROM parsed
