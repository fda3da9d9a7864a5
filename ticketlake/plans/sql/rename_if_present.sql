SELECT * RENAME (id AS id_chamado) FROM {{flatten_structs}}
