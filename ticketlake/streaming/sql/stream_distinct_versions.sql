SELECT DISTINCT id_chamado, ultimaalteracao, situacao, responsavel_id
FROM ticket_updates WHERE id_chamado IS NOT NULL AND ultimaalteracao IS NOT NULL
