WITH workers AS {{ticket_workers}}
SELECT a.id_pessoa AS id_a, b.id_pessoa AS id_b, count(*) AS shared_tickets,
       min(data_referencia) AS first_date, max(data_referencia) AS last_date
FROM workers a JOIN workers b USING (id_chamado, data_referencia)
WHERE a.id_pessoa < b.id_pessoa GROUP BY ALL
