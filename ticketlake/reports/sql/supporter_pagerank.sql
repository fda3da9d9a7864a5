WITH RECURSIVE calls AS (
    SELECT responsavel_id AS caller, id_pessoa_apoio AS called,
           count(*) / sum(count(*)) OVER (PARTITION BY responsavel_id) AS part
    FROM {{silver_fact}} WHERE id_pessoa_apoio <> responsavel_id GROUP BY responsavel_id, id_pessoa_apoio
),
persons AS (
    SELECT id_pessoa, bool_or(calls_others) AS calls_others, count(*) OVER () AS n
    FROM (SELECT unnest([caller, called]) AS id_pessoa, unnest([true, false]) AS calls_others FROM calls)
    GROUP BY id_pessoa
),
scores AS (
    SELECT 0 AS step, id_pessoa, calls_others, n, 1 / n AS score FROM persons
    UNION ALL
    SELECT step + 1, id_pessoa, calls_others, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(calls_others, 0, score)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT called AS id_pessoa, sum(score * part) AS received
               FROM scores JOIN calls ON caller = scores.id_pessoa GROUP BY called) USING (id_pessoa)
    WHERE step < 20
)
SELECT id_pessoa, score FROM scores WHERE step = 20
