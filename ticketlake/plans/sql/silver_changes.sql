-- What turns the silver rows in `old_rows` into those in `new_rows`.
SELECT 'insert' AS change_type, * FROM new_rows ANTI JOIN old_rows USING (id_fato_chamado)
UNION ALL
SELECT 'delete', * FROM old_rows ANTI JOIN new_rows USING (id_fato_chamado)
UNION ALL
SELECT 'update', * FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows)
SEMI JOIN old_rows USING (id_fato_chamado)
