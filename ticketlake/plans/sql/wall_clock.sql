SELECT arrival_id, sent.aberto AS as_sent, stored.aberto
FROM raw_tickets sent JOIN {{normalize_tickets}} stored USING (arrival_id)
