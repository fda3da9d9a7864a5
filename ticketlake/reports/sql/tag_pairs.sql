WITH tags AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS n FROM {{ticket_tags}})
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS n_tickets,
       count(*) * (SELECT count(DISTINCT id_chamado) FROM tags) / (a.n * b.n) AS lift
FROM tags a JOIN tags b USING (id_chamado) WHERE a.tag_id < b.tag_id GROUP BY a.tag_id, b.tag_id, a.n, b.n
