-- Exam scores with NULL as 0.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO, coalesce(NU_NOTA_CN, 0) AS NU_NOTA_CN, coalesce(NU_NOTA_CH, 0) AS NU_NOTA_CH, coalesce(NU_NOTA_LC, 0) AS NU_NOTA_LC, coalesce(NU_NOTA_MT, 0) AS NU_NOTA_MT, coalesce(NU_NOTA_REDACAO, 0) AS NU_NOTA_REDACAO FROM exam
