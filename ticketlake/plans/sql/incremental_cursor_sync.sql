-- Runs day after day, each from the cursor that the one before left.
WITH RECURSIVE days AS (
    SELECT received_at::DATE AS load_date, count(*) AS n_rows, row_number() OVER (ORDER BY received_at::DATE) AS run,
           coalesce(list({'ticket': id_chamado, 'changed': ultimaalteracao})
                    FILTER (id_chamado IS NOT NULL AND ultimaalteracao IS NOT NULL), []) AS offered
    FROM ticket_updates GROUP BY received_at::DATE
),
runs AS (
    SELECT 0::BIGINT AS run, NULL::TIMESTAMP AS cursor_before,
           []::STRUCT(ticket BIGINT, changed TIMESTAMP)[] AS taken, max(ultimaalteracao) AS cursor_after
    FROM bronze_tickets
    UNION ALL
    SELECT run, before, taken, greatest(before, list_max(list_transform(taken, lambda r: r.changed)))
    FROM (SELECT days.run, runs.cursor_after AS before,
                 list_filter(offered, lambda r: runs.cursor_after IS NULL
                                             OR r.changed >= runs.cursor_after - INTERVAL 24 HOUR) AS taken
          FROM runs JOIN days ON days.run = runs.run + 1)
)
SELECT load_date, cursor_before, cursor_after, len(taken) AS rows_taken,
       list_unique(list_transform(taken, lambda r: r.ticket))::BIGINT AS tickets_taken,
       n_rows - len(taken) AS rows_skipped
FROM runs JOIN days USING (run)
