WITH entries AS {{ticket_supporters}}
SELECT * EXCLUDE (entry, repeated, overlong),
       concat_ws(',', if(repeated, 'repeated_key', NULL), if(overlong, 'too_long', NULL)) AS reasons
FROM {{fact_candidates}} WHERE repeated OR overlong
