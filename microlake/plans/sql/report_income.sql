-- Median composite score by edition and family income band.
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
SELECT NU_ANO AS ano_prova_salario,
       CASE WHEN Q006 = 'A' THEN '(A) Nenhuma renda' WHEN Q006 = 'B' THEN '(B) Até 1000'
            WHEN Q006 = 'C' THEN '(C) Entre 1000 e 1500' WHEN Q006 = 'D' THEN '(D) Entre 1500 e 2000'
            WHEN Q006 = 'E' THEN '(E) Entre 2000 e 2500' ELSE '(F) Acima 2500' END AS salario,
       (quantile_cont(NU_NOTA_CN, 0.5) + quantile_cont(NU_NOTA_CH, 0.5) + quantile_cont(NU_NOTA_LC, 0.5) + quantile_cont(NU_NOTA_MT, 0.5) + quantile_cont(NU_NOTA_REDACAO, 0.5)) / 5 AS nota
FROM eligible WHERE Q006 IN ('A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q')
GROUP BY 1, 2 ORDER BY 1, 2
