SELECT DISTINCT * FROM {{explode_json_outer}}
