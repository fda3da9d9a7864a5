WITH entries AS {{ticket_supporters}}
SELECT id_fato_chamado, id_chamado, count(*) AS n_rows, count(DISTINCT entry) AS n_pairs,
       n_rows > n_pairs AS people_repeat
FROM {{fact_candidates}} GROUP BY id_fato_chamado, id_chamado HAVING count(*) > 1
