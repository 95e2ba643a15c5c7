-- Median composite score per edition over all candidates.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_ANO, (quantile_cont(NU_NOTA_CN, 0.5) + quantile_cont(NU_NOTA_CH, 0.5) + quantile_cont(NU_NOTA_LC, 0.5) + quantile_cont(NU_NOTA_MT, 0.5) + quantile_cont(NU_NOTA_REDACAO, 0.5)) / 5 AS nota FROM exam GROUP BY 1
