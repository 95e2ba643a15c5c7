-- School type decoded per exam row.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO, TP_ESCOLA, CASE TP_ESCOLA WHEN '1' THEN 'Não Respondeu' WHEN '2' THEN 'Pública' WHEN '3' THEN 'Exterior' WHEN '4' THEN 'Privada' END AS tipo_escola FROM exam
