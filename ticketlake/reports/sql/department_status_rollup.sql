SELECT (3 - bit_count(grouping(departamento_responsavel_nome, ref_month, situacao_nome)))::INT AS group_depth,
       departamento_responsavel_nome, ref_month, situacao_nome,
       count(*) AS n_rows, count(DISTINCT id_chamado) AS n_tickets, count(DISTINCT id_pessoa_apoio) AS n_supporters
FROM (SELECT *, date_trunc('month', data_referencia)::DATE AS ref_month FROM {{silver_fact}})
GROUP BY ROLLUP (departamento_responsavel_nome, ref_month, situacao_nome)
HAVING count(*) > 0
