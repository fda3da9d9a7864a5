SELECT id_chamado, id_pessoa_apoio, nome_pessoa_apoio
FROM bronze_tickets LEFT JOIN {{extract_json_fields}} USING (id_chamado)
