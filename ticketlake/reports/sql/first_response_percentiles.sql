WITH subjects AS (
    SELECT assunto_id, count(*) AS n_tickets, count(*) FILTER (primeirainteracao >= aberto) AS n_answered,
           list_sort(list(date_sub('second', aberto, primeirainteracao)) FILTER (primeirainteracao >= aberto)) AS waits
    FROM bronze_tickets GROUP BY assunto_id
)
SELECT assunto_id, n_tickets, n_answered,
       waits[(50 * n_answered + 99) // 100] AS p50_seconds,
       waits[(90 * n_answered + 99) // 100] AS p90_seconds,
       waits[(99 * n_answered + 99) // 100] AS p99_seconds
FROM subjects
