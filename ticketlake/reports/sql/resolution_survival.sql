WITH tickets AS (
    SELECT departamento_id, coalesce(resolvido, concluido) AS finish,
           (finish < TIMESTAMP '2025-01-01') IS TRUE AS finished,
           (date_sub('hour', aberto, if(finished, finish, TIMESTAMP '2025-01-01')) // 24)::INT AS age_days
    FROM bronze_tickets WHERE aberto < TIMESTAMP '2025-01-01' AND (finish < aberto) IS NOT TRUE
),
steps AS (SELECT departamento_id, age_days, count(*) AS n_finished FROM tickets WHERE finished GROUP BY ALL),
at_risk AS (
    SELECT *, (SELECT count(*) FROM tickets WHERE tickets.departamento_id IS NOT DISTINCT FROM steps.departamento_id
                                              AND tickets.age_days >= steps.age_days) AS n_at_risk
    FROM steps
)
SELECT *, product(1 - n_finished / n_at_risk) OVER (PARTITION BY departamento_id ORDER BY age_days) AS still_open
FROM at_risk
