-- Ten test cities per edition by median mathematics score among cities with 30 or more candidates.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy), c AS (
    SELECT NU_ANO, CO_MUNICIPIO_PROVA, count(*) AS candidatos, quantile_cont(NU_NOTA_MT, 0.5) AS mediana_mt
    FROM exam WHERE TP_PRESENCA_MT = '1' AND NU_NOTA_MT IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT NU_ANO, CAST(row_number() OVER (PARTITION BY NU_ANO ORDER BY mediana_mt DESC, CO_MUNICIPIO_PROVA) AS INTEGER) AS posicao,
       CO_MUNICIPIO_PROVA, candidatos, mediana_mt
FROM c QUALIFY posicao <= 10
