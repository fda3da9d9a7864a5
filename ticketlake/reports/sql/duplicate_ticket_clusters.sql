-- Compares every two tickets of a unit and subject.
WITH titles AS (
    SELECT *, list_distinct(regexp_extract_all(lower(strip_accents(titulo)), '[a-z0-9]+')) AS words
    FROM bronze_tickets WHERE len(words) > 0
),
links AS (
    SELECT one.id_chamado AS a, other.id_chamado AS b
    FROM titles one JOIN titles other USING (unidade_id, assunto_id)
    WHERE a < b AND abs(date_diff('microsecond', one.aberto, other.aberto)) <= 72 * 3600 * 1000000::BIGINT
      AND 10 * len(list_intersect(one.words, other.words)) >= 7 * list_unique(one.words || other.words)
)
SELECT node AS id_chamado, component AS cluster_id, component_size AS cluster_size FROM {{linked_groups}}
