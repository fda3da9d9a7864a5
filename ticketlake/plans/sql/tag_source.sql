SELECT arrival_id, tipo, 'HELPDESK' AS tipo_origem FROM raw_tickets
