SELECT arrival_id, aberto, resolvido, concluido, resolverplanejado, resolverestipulado, primeirainteracao,
       ultimaalteracao
FROM {{normalize_tickets}}
