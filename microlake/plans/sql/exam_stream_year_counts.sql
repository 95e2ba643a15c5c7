-- Rows and distinct registrations per edition and test state.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_ANO, SG_UF_PROVA, count(*) AS linhas, count(DISTINCT NU_INSCRICAO) AS inscricoes FROM exam GROUP BY 1, 2
