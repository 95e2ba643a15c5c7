-- Codes that the data dictionary lacks, by layout, column and year, with the rows that hold them.
WITH exam AS (UNPIVOT (SELECT NU_ANO, COLUMNS('^(IN_TREINEIRO|TP_[^S].*|TP_S[^E].*|Q00[1-46-9]|Q01.|Q02[0-7])$') FROM exam_entries) ON COLUMNS(* EXCLUDE NU_ANO) INTO NAME coluna VALUE codigo),
     legacy AS (UNPIVOT (SELECT NU_ANO, COLUMNS('^(IN_TREINEIRO|TP_[^S].*|TP_S[^E].*|Q00[1-46-9]|Q01.|Q02[0-7])$') FROM exam_entries_legacy) ON COLUMNS(* EXCLUDE NU_ANO) INTO NAME coluna VALUE codigo),
     schools AS (UNPIVOT (SELECT NU_ANO_CENSO, COLUMNS('^(TP|IN)_') FROM school_census) ON COLUMNS(* EXCLUDE NU_ANO_CENSO) INTO NAME coluna VALUE codigo),
     held AS (SELECT 'exame-2017' AS conjunto, coluna, NU_ANO AS ano, codigo FROM exam
              UNION ALL SELECT 'exame-2016', coluna, NU_ANO, codigo FROM legacy
              UNION ALL SELECT 'censo', coluna, NU_ANO_CENSO, codigo FROM schools)
SELECT conjunto, coluna, ano, codigo, count(*) AS linhas
FROM held ANTI JOIN code_labels l ON l.CONJUNTO = held.conjunto AND l.COLUNA = held.coluna AND l.CODIGO = held.codigo
GROUP BY ALL
