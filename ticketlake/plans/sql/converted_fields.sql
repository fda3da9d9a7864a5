-- The flattened text rows in `flat` with their numbers and times converted.
-- The pattern for number columns matches every id but arrival_id.
WITH numbers AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(id_chamado|tipo|situacao|count.*|(responsavel|.*[eo])_id)$')),
           list_transform(
               [TRY_CAST(regexp_extract(
                   COLUMNS('^(id_chamado|tipo|situacao|count.*|(responsavel|.*[eo])_id)$'),
                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38, 18))],
               lambda n: CASE WHEN n = trunc(n) THEN TRY_CAST(n AS BIGINT) END)[1]
    FROM flat
)
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(aberto|resolv.*|concluido|primeirainteracao|ultimaalteracao)$')),
       TRY_CAST(left(regexp_extract(
           COLUMNS('^(aberto|resolv.*|concluido|primeirainteracao|ultimaalteracao)$'),
           '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?$'), 19) AS TIMESTAMP),
       'HELPDESK' AS tipo_origem
FROM numbers
