WITH entries AS {{ticket_supporters}}
SELECT count(*) AS candidate_rows,
       count(DISTINCT id_fato_chamado) FILTER (repeated) AS repeated_keys,
       count(*) FILTER (overlong) AS overlong_rows,
       repeated_keys = 0 AND overlong_rows = 0 AS replaced,
       count(*) FILTER (NOT repeated AND NOT overlong) AS table_rows
FROM {{fact_candidates}}
