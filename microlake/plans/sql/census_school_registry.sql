-- School identity per census row.
SELECT NU_ANO_CENSO, CO_ENTIDADE, SG_UF, upper(replace(strip_accents(NO_ENTIDADE), 'ß', 'ss')) AS NO_ENTIDADE, upper(replace(strip_accents(NO_MUNICIPIO), 'ß', 'ss')) AS NO_MUNICIPIO,
       CASE WHEN regexp_full_match(substr(DT_ANO_LETIVO_INICIO, 1, 9), '[0-9]{2}[A-Za-z]{3}[0-9]{4}') THEN CAST(try_strptime(substr(DT_ANO_LETIVO_INICIO, 1, 9), '%d%b%Y') AS DATE) END AS DT_ANO_LETIVO_INICIO, CASE WHEN regexp_full_match(substr(DT_ANO_LETIVO_TERMINO, 1, 9), '[0-9]{2}[A-Za-z]{3}[0-9]{4}') THEN CAST(try_strptime(substr(DT_ANO_LETIVO_TERMINO, 1, 9), '%d%b%Y') AS DATE) END AS DT_ANO_LETIVO_TERMINO,
       nullif(NU_CNPJ_ESCOLA_PRIVADA, '99999999999999') AS NU_CNPJ_ESCOLA_PRIVADA,
       nullif(NU_CNPJ_MANTENEDORA, '99999999999999') AS NU_CNPJ_MANTENEDORA
FROM school_census
