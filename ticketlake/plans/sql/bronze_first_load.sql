SELECT * EXCLUDE (arrival_id) REPLACE (
    tipo::INT AS tipo, situacao::INT AS situacao, departamento_id::TEXT AS departamento_id,
    assunto_id::TEXT AS assunto_id,
    countinteracaopublico::INT AS countinteracaopublico, countinteracaointerno::INT AS countinteracaointerno)
FROM {{normalize_tickets}} ANTI JOIN {{conform_schema}} USING (arrival_id)
QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY id_chamado)
