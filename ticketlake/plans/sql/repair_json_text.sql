SELECT id_chamado,
       CASE WHEN coalesce(apoio, '') = '' THEN 'absent' WHEN supporters IS NULL THEN 'unreadable'
            WHEN json_valid(apoio) THEN 'json' ELSE 'legacy' END AS list_format,
       CASE list_format WHEN 'json' THEN apoio WHEN 'legacy' THEN json(supporters)::VARCHAR END AS apoio_json,
       apoio.replace('''', '"').replace(': True', ': true').replace(': False', ': false') AS literal_text
FROM bronze_tickets JOIN {{parsed_lists}} USING (id_chamado)
