WITH synced AS {{bronze_sync}}
SELECT * FROM (WITH bronze_tickets AS (SELECT * FROM synced) SELECT * FROM {{silver_fact}})
