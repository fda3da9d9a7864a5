SELECT id_chamado, id_pessoa_apoio, min(nome_pessoa_apoio) AS nome_pessoa_apoio, count(*) AS n_spellings
FROM {{ticket_supporters}} entry
GROUP BY id_chamado, id_pessoa_apoio, lower(strip_accents(rtrim(entry.nome_pessoa_apoio, ' ')))
