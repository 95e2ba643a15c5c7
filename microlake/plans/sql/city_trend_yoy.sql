-- Mean mathematics score per test city and edition and its change from the previous edition.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy), c AS (
    SELECT CO_MUNICIPIO_PROVA, NU_ANO, avg(NU_NOTA_MT) AS media_mt FROM exam
    WHERE TP_PRESENCA_MT = '1' AND NU_NOTA_MT IS NOT NULL GROUP BY 1, 2
)
SELECT *, media_mt - lag(media_mt) OVER (PARTITION BY CO_MUNICIPIO_PROVA ORDER BY NU_ANO) AS variacao FROM c
