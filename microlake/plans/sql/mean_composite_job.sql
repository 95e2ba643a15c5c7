-- Mean composite score per edition over all candidates.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_ANO, (avg(NU_NOTA_CN) + avg(NU_NOTA_CH) + avg(NU_NOTA_LC) + avg(NU_NOTA_MT) + avg(NU_NOTA_REDACAO)) / 5 AS nota FROM exam GROUP BY 1
