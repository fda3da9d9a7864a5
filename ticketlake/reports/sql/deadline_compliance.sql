WITH judged AS (
    SELECT departamento_id, date_trunc('month', aberto)::DATE AS opened_month,
           CASE WHEN resolverestipulado IS NULL THEN 'none'
                WHEN coalesce(resolvido, concluido) <= resolverestipulado THEN 'met'
                WHEN coalesce(resolvido, concluido) IS NOT NULL THEN 'missed'
                WHEN resolverestipulado < TIMESTAMP '2025-01-01' THEN 'overdue' ELSE 'pending' END AS outcome
    FROM bronze_tickets
)
SELECT departamento_id, opened_month,
       count(*) FILTER (outcome = 'met') AS n_met, count(*) FILTER (outcome = 'missed') AS n_missed,
       count(*) FILTER (outcome = 'overdue') AS n_overdue, count(*) FILTER (outcome = 'pending') AS n_pending,
       count(*) FILTER (outcome = 'none') AS n_no_deadline,
       n_met / nullif(n_met + n_missed + n_overdue, 0) AS compliance
FROM judged GROUP BY departamento_id, opened_month
