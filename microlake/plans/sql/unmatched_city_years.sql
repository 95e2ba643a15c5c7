-- Exam city-years that miss the census by name, with the census names of their municipalities.
WITH eligible AS (SELECT NU_ANO AS ANO_PROVA, upper(replace(strip_accents(NO_MUNICIPIO_ESC), 'ß', 'ss')) AS NO_MUNICIPIO_ESC, SG_UF_ESC, CO_MUNICIPIO_ESC FROM (FROM exam_entries UNION ALL BY NAME FROM exam_entries_legacy)
                  WHERE NO_MUNICIPIO_ESC IS NOT NULL AND SG_UF_ESC IS NOT NULL AND TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1'),
     schools AS (SELECT DISTINCT NU_ANO_CENSO, CO_MUNICIPIO, upper(replace(strip_accents(NO_MUNICIPIO), 'ß', 'ss')) AS NO_MUNICIPIO_CENSO, SG_UF AS SG_UF_CENSO FROM school_census),
     base AS (SELECT ANO_PROVA, NO_MUNICIPIO_ESC, SG_UF_ESC, count(*) AS candidatos FROM eligible
              WHERE ANO_PROVA || NO_MUNICIPIO_ESC || SG_UF_ESC NOT IN (SELECT NU_ANO_CENSO || NO_MUNICIPIO_CENSO || SG_UF_CENSO FROM schools) GROUP BY ALL),
     names AS (SELECT DISTINCT ANO_PROVA, NO_MUNICIPIO_ESC, SG_UF_ESC, NO_MUNICIPIO_CENSO, SG_UF_CENSO
               FROM eligible JOIN schools ON NU_ANO_CENSO = ANO_PROVA AND CO_MUNICIPIO = CO_MUNICIPIO_ESC)
SELECT * FROM base LEFT JOIN names USING (ANO_PROVA, NO_MUNICIPIO_ESC, SG_UF_ESC)
