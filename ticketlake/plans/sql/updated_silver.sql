-- Silver rebuilt from bronze after the ticket updates.
WITH upserted AS {{upsert_by_key}}
SELECT * FROM (WITH bronze_tickets AS (SELECT * FROM upserted) SELECT * FROM {{silver_fact}})
