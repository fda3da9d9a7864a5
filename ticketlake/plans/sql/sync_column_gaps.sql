WITH staged AS {{staged_records}},
loaded AS (SELECT * FROM staged WHERE sync_id NOT IN (SELECT arrival_id[1] FROM {{staging_violations}}))
SELECT sync_id, column_name, rows_sent
FROM (SELECT sync_id, column_name, column_name AS name, count(*) AS rows_sent
      FROM loaded, (DESCRIBE bronze_tickets) GROUP BY ALL)
ANTI JOIN {{supplied_fields}} USING (sync_id, name)
