SELECT * FROM {{silver_fact}}
