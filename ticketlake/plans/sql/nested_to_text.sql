SELECT arrival_id, to_json(apoio)::VARCHAR AS apoio, to_json(etiqueta)::VARCHAR AS etiqueta FROM raw_tickets
