-- Scores in 50-point bins per edition and subject.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * FROM exam_entries_legacy
), s AS (
    SELECT NU_ANO, 'CN' AS area, NU_NOTA_CN AS nota FROM exam UNION ALL
    SELECT NU_ANO, 'CH', NU_NOTA_CH FROM exam UNION ALL
    SELECT NU_ANO, 'LC', NU_NOTA_LC FROM exam UNION ALL
    SELECT NU_ANO, 'MT', NU_NOTA_MT FROM exam UNION ALL
    SELECT NU_ANO, 'REDACAO', NU_NOTA_REDACAO FROM exam
)
SELECT NU_ANO, area, CAST(50 * floor(nota / 50) AS INTEGER) AS faixa, count(*) AS contagem
FROM s WHERE nota IS NOT NULL GROUP BY 1, 2, 3
