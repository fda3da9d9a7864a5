SELECT again.id_chamado, earlier.id_chamado AS previous_ticket,
       date_sub('second', earlier.resolvido, again.aberto) AS gap_seconds
FROM bronze_tickets again JOIN bronze_tickets earlier USING (solicitante_id, assunto_id)
WHERE earlier.id_chamado <> again.id_chamado
  AND earlier.resolvido BETWEEN again.aberto - INTERVAL 168 HOUR AND again.aberto
QUALIFY row_number() OVER (PARTITION BY again.id_chamado ORDER BY earlier.resolvido DESC, earlier.id_chamado DESC) = 1
