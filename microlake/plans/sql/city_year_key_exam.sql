-- Conformed city-year key of eligible candidates.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * EXCLUDE (IN_CERTIFICADO, NO_ENTIDADE_CERTIFICACAO, CO_UF_ENTIDADE_CERTIFICACAO, SG_UF_ENTIDADE_CERTIFICACAO,
        Q028, Q029, Q030, Q031, Q032, Q033, Q034, Q035, Q036, Q037, Q038, Q039, Q040, Q041, Q042, Q043, Q044, Q045,
        Q046, Q047, Q048, Q049, Q050) FROM exam_entries_legacy
), eligible AS (
    SELECT * FROM exam
    WHERE NO_MUNICIPIO_ESC IS NOT NULL AND SG_UF_ESC IS NOT NULL
      AND TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1'
)
SELECT sha256(NU_ANO || coalesce(upper(replace(strip_accents(NO_MUNICIPIO_ESC), 'ß', 'ss')), '') || coalesce(SG_UF_ESC, '') || 'wU0bRB') AS ID_CIDADE_ANO,
       NU_ANO AS ANO_PROVA, upper(replace(strip_accents(NO_MUNICIPIO_ESC), 'ß', 'ss')) AS NO_MUNICIPIO_ESC, SG_UF_ESC,
       count(*) AS candidatos
FROM eligible GROUP BY 2, 3, 4
