-- Mean composite score by edition and computers in the household.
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
SELECT NU_ANO AS ano_prova_computador,
       CASE Q024 WHEN 'A' THEN '0' WHEN 'B' THEN '1' WHEN 'C' THEN '2' WHEN 'D' THEN '3' WHEN 'E' THEN '4' END AS computador,
       (avg(NU_NOTA_CN) + avg(NU_NOTA_CH) + avg(NU_NOTA_LC) + avg(NU_NOTA_MT) + avg(NU_NOTA_REDACAO)) / 5 AS nota
FROM eligible WHERE Q024 IN ('A', 'B', 'C', 'D', 'E')
GROUP BY 1, 2 ORDER BY 1, 2
