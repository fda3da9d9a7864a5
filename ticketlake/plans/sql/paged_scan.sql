SELECT sync_id, page_no, pos, id_chamado, titulo, record->>'ultimaAlteracao' AS ultimaalteracao
FROM {{staged_records}}
