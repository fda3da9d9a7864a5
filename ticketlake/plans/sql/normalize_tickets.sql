WITH flat AS (
    SELECT * FROM (SELECT * EXCLUDE (apoio, etiqueta) FROM {{rename_if_present}})
    JOIN {{nested_to_text}} USING (arrival_id)
)
SELECT * FROM {{converted_fields}}
