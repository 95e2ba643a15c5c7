-- Both exam layouts in the current shape, matched by name.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO, CO_PROVA_CN, CO_PROVA_CH, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO, Q005, Q027, SOURCE_FILE FROM exam
