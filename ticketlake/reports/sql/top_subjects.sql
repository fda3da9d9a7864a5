WITH yearly AS (
    SELECT departamento_solicitante_nome, year(data_referencia)::INT AS ref_year, assunto_id,
           min(assunto_nome) AS assunto_nome, count(DISTINCT id_chamado) AS n_tickets
    FROM {{silver_fact}} WHERE assunto_id IS NOT NULL GROUP BY ALL
)
SELECT yearly.*, coalesce(earlier.n_tickets, 0) AS n_previous_year,
       (row_number() OVER (PARTITION BY departamento_solicitante_nome, ref_year
                           ORDER BY yearly.n_tickets DESC, assunto_id))::INT AS subject_rank
FROM yearly
LEFT JOIN (SELECT * REPLACE (ref_year + 1 AS ref_year) FROM yearly) earlier
USING (departamento_solicitante_nome, ref_year, assunto_id)
QUALIFY subject_rank <= 5
