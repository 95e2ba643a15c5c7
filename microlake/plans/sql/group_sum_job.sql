-- Enrolments, teachers and classes per city and year.
SELECT NU_ANO_CENSO, CO_MUNICIPIO, CAST(sum(CASE WHEN regexp_full_match(QT_MAT_BAS, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS AS INTEGER) END) AS BIGINT) AS QT_MAT_BAS, CAST(sum(CASE WHEN regexp_full_match(QT_DOC_BAS, '[0-9]+') THEN TRY_CAST(QT_DOC_BAS AS INTEGER) END) AS BIGINT) AS QT_DOC_BAS, CAST(sum(CASE WHEN regexp_full_match(QT_TUR_BAS, '[0-9]+') THEN TRY_CAST(QT_TUR_BAS AS INTEGER) END) AS BIGINT) AS QT_TUR_BAS FROM school_census GROUP BY 1, 2
