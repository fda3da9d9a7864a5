WITH spans AS (
    SELECT departamento_id, aberto::DATE AS opened,
           CASE WHEN coalesce(resolvido, concluido) < aberto THEN aberto
           ELSE coalesce(resolvido, concluido) END::DATE AS finished
    FROM bronze_tickets WHERE aberto IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(opened), greatest(max(opened), max(finished)),
           INTERVAL 1 DAY))::DATE AS backlog_date
    FROM spans
)
SELECT departamento_id, backlog_date,
       count(*) FILTER (opened = backlog_date) AS n_opened, count(*) FILTER (finished = backlog_date) AS n_finished,
       count(*) FILTER (opened <= backlog_date AND (finished IS NULL OR finished > backlog_date)) AS n_open
FROM spans, calendar GROUP BY ALL
