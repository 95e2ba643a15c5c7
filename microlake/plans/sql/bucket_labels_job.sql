-- Family income folded into six bands with a default band.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO, Q006, CASE Q006 WHEN 'A' THEN '(A) Nenhuma renda' WHEN 'B' THEN '(B) Até 1000' WHEN 'C' THEN '(C) Entre 1000 e 1500'
    WHEN 'D' THEN '(D) Entre 1500 e 2000' WHEN 'E' THEN '(E) Entre 2000 e 2500' ELSE '(F) Acima 2500' END AS salario FROM exam
