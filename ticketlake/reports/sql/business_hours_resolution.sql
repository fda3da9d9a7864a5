-- Adds up the overlap with the office hours of every single day.
SELECT id_chamado, date_sub('second', aberto, resolvido) AS elapsed_seconds,
       (list_sum(list_transform(
           generate_series(date_trunc('day', aberto)::TIMESTAMP, resolvido, INTERVAL 1 DAY),
           lambda d: if(isodow(d) > 5, 0, greatest(0, date_diff(
               'microsecond', greatest(aberto, d + INTERVAL 8 HOUR), least(resolvido, d + INTERVAL 18 HOUR))))
       )) // 1000000)::BIGINT AS working_seconds
FROM bronze_tickets WHERE resolvido >= aberto
