WITH old_rows AS {{silver_fact}}, new_rows AS {{updated_silver}}
SELECT * FROM {{silver_changes}}
