-- Compares every name with every other.
WITH names AS (
    SELECT DISTINCT id_pessoa, trim(lower(strip_accents(nome_oficial)), ' ') AS name FROM people WHERE name <> ''
)
SELECT a.id_pessoa AS id_a, b.id_pessoa AS id_b, min(levenshtein(a.name, b.name))::INT AS edit_distance
FROM names a JOIN names b ON a.id_pessoa < b.id_pessoa AND abs(length(a.name) - length(b.name)) <= 1
GROUP BY ALL HAVING edit_distance <= 1
