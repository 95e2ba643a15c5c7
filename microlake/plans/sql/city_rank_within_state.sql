-- Dense rank of test cities within state and edition by mean composite score.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy), c AS (
    SELECT NU_ANO, SG_UF_PROVA, CO_MUNICIPIO_PROVA, count(*) AS candidatos,
           CAST(round(sum(CAST(NU_NOTA_CN AS DECIMAL(12,4)) + CAST(NU_NOTA_CH AS DECIMAL(12,4)) + CAST(NU_NOTA_LC AS DECIMAL(12,4))
                   + CAST(NU_NOTA_MT AS DECIMAL(12,4)) + CAST(NU_NOTA_REDACAO AS DECIMAL(12,4))) / (count(*) * 5), 4) AS DOUBLE) AS nota_media
    FROM exam WHERE TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1'
      AND NU_NOTA_CN IS NOT NULL AND NU_NOTA_CH IS NOT NULL AND NU_NOTA_LC IS NOT NULL AND NU_NOTA_MT IS NOT NULL AND NU_NOTA_REDACAO IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY NU_ANO, SG_UF_PROVA ORDER BY nota_media DESC) AS INTEGER) AS posicao FROM c
