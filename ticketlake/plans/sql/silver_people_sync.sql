WITH winners AS (
    SELECT * FROM people_changes WHERE id_pessoa IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_pessoa ORDER BY valid_from DESC, arrival_id DESC) = 1
),
changed_people AS (
    SELECT * FROM people ANTI JOIN winners USING (id_pessoa)
    UNION ALL
    SELECT id_pessoa, nome_oficial, departamento_nome FROM winners WHERE removed IS NOT TRUE
),
old_rows AS {{silver_fact}},
new_rows AS (WITH people AS (SELECT * FROM changed_people) SELECT * FROM {{silver_fact}})
SELECT * FROM {{silver_changes}}
