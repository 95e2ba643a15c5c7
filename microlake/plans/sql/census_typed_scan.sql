-- Census columns typed by prefix.
SELECT NU_ANO_CENSO, CO_ENTIDADE, NO_ENTIDADE, CASE WHEN regexp_full_match(substr(DT_ANO_LETIVO_INICIO, 1, 9), '[0-9]{2}[A-Za-z]{3}[0-9]{4}') THEN CAST(try_strptime(substr(DT_ANO_LETIVO_INICIO, 1, 9), '%d%b%Y') AS DATE) END AS DT_ANO_LETIVO_INICIO,
       CASE WHEN regexp_full_match(substr(DT_ANO_LETIVO_TERMINO, 1, 9), '[0-9]{2}[A-Za-z]{3}[0-9]{4}') THEN CAST(try_strptime(substr(DT_ANO_LETIVO_TERMINO, 1, 9), '%d%b%Y') AS DATE) END AS DT_ANO_LETIVO_TERMINO, CASE WHEN regexp_full_match(QT_SALAS_EXISTENTES, '[0-9]+') THEN TRY_CAST(QT_SALAS_EXISTENTES AS INTEGER) END AS QT_SALAS_EXISTENTES,
       CASE WHEN regexp_full_match(QT_COMPUTADOR, '[0-9]+') THEN TRY_CAST(QT_COMPUTADOR AS INTEGER) END AS QT_COMPUTADOR, CASE WHEN regexp_full_match(QT_FUNCIONARIOS, '[0-9]+') THEN TRY_CAST(QT_FUNCIONARIOS AS INTEGER) END AS QT_FUNCIONARIOS, CASE WHEN regexp_full_match(QT_MAT_BAS, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS AS INTEGER) END AS QT_MAT_BAS,
       CASE WHEN regexp_full_match(QT_DOC_BAS, '[0-9]+') THEN TRY_CAST(QT_DOC_BAS AS INTEGER) END AS QT_DOC_BAS, CASE WHEN regexp_full_match(QT_TUR_BAS, '[0-9]+') THEN TRY_CAST(QT_TUR_BAS AS INTEGER) END AS QT_TUR_BAS, SOURCE_FILE
FROM school_census
