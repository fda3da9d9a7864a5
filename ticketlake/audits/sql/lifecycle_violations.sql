SELECT id_chamado, 'no_opening_time' AS rule_name FROM bronze_tickets WHERE aberto IS NULL
UNION ALL SELECT id_chamado, 'answered_before_opened' FROM bronze_tickets WHERE primeirainteracao < aberto
UNION ALL SELECT id_chamado, 'resolved_before_opened' FROM bronze_tickets WHERE resolvido < aberto
UNION ALL SELECT id_chamado, 'closed_before_resolved' FROM bronze_tickets WHERE concluido < resolvido
UNION ALL SELECT id_chamado, 'done_without_resolution' FROM bronze_tickets
WHERE situacao IN (2, 3) AND resolvido IS NULL
UNION ALL SELECT id_chamado, 'unknown_status' FROM bronze_tickets WHERE (situacao BETWEEN 1 AND 6) IS NOT TRUE
