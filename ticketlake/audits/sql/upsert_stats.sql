WITH applied AS (
    SELECT arrival_id, received_at, id_chamado,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (arrival_id, received_at)))) AS ticket
    FROM (SELECT * FROM bronze_tickets UNION ALL BY NAME SELECT * FROM ticket_updates)
),
judged AS (
    SELECT received_at::DATE AS load_date,
           lag(ticket) OVER (PARTITION BY id_chamado ORDER BY arrival_id NULLS FIRST) AS stored,
           CASE WHEN id_chamado IS NULL THEN 'rejected' WHEN stored IS NULL THEN 'inserted'
                WHEN stored = ticket THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM applied
)
SELECT load_date,
       count(*) FILTER (outcome = 'inserted') AS n_inserted, count(*) FILTER (outcome = 'updated') AS n_updated,
       count(*) FILTER (outcome = 'unchanged') AS n_unchanged, count(*) FILTER (outcome = 'rejected') AS n_rejected,
       n_inserted + 2 * n_updated AS affected_rows
FROM judged WHERE load_date IS NOT NULL GROUP BY load_date
