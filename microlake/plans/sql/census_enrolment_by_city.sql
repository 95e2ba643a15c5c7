-- Schools, enrolments, teachers and classes per city and year.
WITH d AS (SELECT DISTINCT * FROM school_census)
SELECT NU_ANO_CENSO, CO_MUNICIPIO, count(DISTINCT CO_ENTIDADE) AS escolas,
       CAST(sum(CASE WHEN regexp_full_match(QT_MAT_BAS, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS AS INTEGER) END) AS BIGINT) AS matriculas, CAST(sum(CASE WHEN regexp_full_match(QT_DOC_BAS, '[0-9]+') THEN TRY_CAST(QT_DOC_BAS AS INTEGER) END) AS BIGINT) AS docentes,
       CAST(sum(CASE WHEN regexp_full_match(QT_TUR_BAS, '[0-9]+') THEN TRY_CAST(QT_TUR_BAS AS INTEGER) END) AS BIGINT) AS turmas
FROM d GROUP BY 1, 2
