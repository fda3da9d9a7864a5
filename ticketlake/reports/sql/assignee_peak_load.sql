-- Counts the open tickets at the opening of every ticket.
WITH spans AS (
    SELECT id_chamado, responsavel_id, aberto, coalesce(resolvido, concluido, TIMESTAMP 'infinity') AS finish
    FROM bronze_tickets WHERE responsavel_id IS NOT NULL AND finish > aberto
),
loads AS (
    SELECT responsavel_id, opening.id_chamado, opening.aberto, count(*) AS n_open
    FROM spans opening JOIN spans USING (responsavel_id)
    WHERE spans.aberto <= opening.aberto AND opening.aberto < spans.finish GROUP BY ALL
)
SELECT responsavel_id, count(*) AS n_tickets, max(n_open) AS peak_open,
       first(aberto ORDER BY n_open DESC, aberto) AS peak_at
FROM loads GROUP BY responsavel_id
