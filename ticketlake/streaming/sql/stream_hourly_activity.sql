SELECT date_trunc('hour', ultimaalteracao) AS hour_start, departamento_id,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       count(*) FILTER (NOT late AND situacao IN (2, 3)) AS n_done
FROM (SELECT *, received_at > ultimaalteracao + INTERVAL 24 HOUR AS late FROM ticket_updates)
WHERE ultimaalteracao IS NOT NULL GROUP BY ALL
