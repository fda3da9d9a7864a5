SELECT id_chamado, min(aberto) + INTERVAL 4 HOUR AS due_at, min(primeirainteracao) AS answered_at
FROM ticket_updates WHERE id_chamado IS NOT NULL GROUP BY id_chamado
HAVING due_at < (SELECT max(received_at) FROM ticket_updates) AND (answered_at IS NULL OR answered_at > due_at)
