-- Median composite score and candidates by edition, declared race and sex.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * FROM exam_entries_legacy
), eligible AS (
    SELECT * FROM exam
    WHERE NO_MUNICIPIO_ESC IS NOT NULL AND SG_UF_ESC IS NOT NULL
      AND TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1'
)
SELECT NU_ANO AS ano_prova,
       CASE TP_COR_RACA WHEN '0' THEN 'Não declarado' WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Parda'
                        WHEN '4' THEN 'Amarela' WHEN '5' THEN 'Indígena' END AS cor_raca,
       TP_SEXO AS sexo, count(*) AS candidatos,
       (quantile_cont(NU_NOTA_CN, 0.5) + quantile_cont(NU_NOTA_CH, 0.5) + quantile_cont(NU_NOTA_LC, 0.5) + quantile_cont(NU_NOTA_MT, 0.5) + quantile_cont(NU_NOTA_REDACAO, 0.5)) / 5 AS nota
FROM eligible GROUP BY 1, 2, 3
