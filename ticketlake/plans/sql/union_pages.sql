WITH records AS {{page_records}}
SELECT * EXCLUDE (record) FROM {{page_fields}}
