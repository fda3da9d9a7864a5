WITH loaded AS {{bronze_first_load}}
SELECT * FROM bronze_tickets ANTI JOIN loaded USING (id_chamado) UNION ALL BY NAME SELECT * FROM loaded
