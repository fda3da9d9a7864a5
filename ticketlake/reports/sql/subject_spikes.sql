WITH daily AS (
    SELECT assunto_id, aberto::DATE AS spike_date, count(*) AS n_tickets, count(DISTINCT unidade_id) AS n_units
    FROM bronze_tickets WHERE assunto_id IS NOT NULL AND aberto IS NOT NULL GROUP BY ALL
),
with_baseline AS (
    SELECT *, (SELECT coalesce(sum(n_tickets), 0)::BIGINT FROM daily earlier
               WHERE earlier.assunto_id = daily.assunto_id
                 AND daily.spike_date - earlier.spike_date BETWEEN 1 AND 28) AS n_prior
    FROM daily
)
SELECT * FROM with_baseline
WHERE n_tickets >= 3 AND 7 * n_tickets >= n_prior AND spike_date - (SELECT min(spike_date) FROM daily) >= 28
