WITH staged AS {{normalize_tickets}}
SELECT * FROM {{staging_violations}}
