WITH entries AS {{ticket_supporters}}
SELECT * EXCLUDE (entry, repeated, overlong) FROM {{fact_candidates}} WHERE NOT repeated AND NOT overlong
