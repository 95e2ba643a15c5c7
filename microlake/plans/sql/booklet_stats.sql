-- Candidates, score mean and spread, mean correct answers per edition, subject and booklet.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * FROM exam_entries_legacy
), s AS (
    SELECT NU_ANO, 'CN' AS area, CO_PROVA_CN AS CO_PROVA, TP_PRESENCA_CN AS p, NU_NOTA_CN AS nota, CASE WHEN TX_RESPOSTAS_CN IS NULL OR TX_GABARITO_CN IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_CN), length(TX_GABARITO_CN)) + 1), lambda i: substr(TX_RESPOSTAS_CN, i, 1) = substr(TX_GABARITO_CN, i, 1))) AS INTEGER) END AS ac FROM exam UNION ALL
    SELECT NU_ANO, 'CH', CO_PROVA_CH, TP_PRESENCA_CH, NU_NOTA_CH, CASE WHEN TX_RESPOSTAS_CH IS NULL OR TX_GABARITO_CH IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_CH), length(TX_GABARITO_CH)) + 1), lambda i: substr(TX_RESPOSTAS_CH, i, 1) = substr(TX_GABARITO_CH, i, 1))) AS INTEGER) END FROM exam UNION ALL
    SELECT NU_ANO, 'LC', CO_PROVA_LC, TP_PRESENCA_LC, NU_NOTA_LC, CASE WHEN TX_RESPOSTAS_LC IS NULL OR TX_GABARITO_LC IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_LC), length(TX_GABARITO_LC)) + 1), lambda i: substr(TX_RESPOSTAS_LC, i, 1) = substr(TX_GABARITO_LC, i, 1))) AS INTEGER) END FROM exam UNION ALL
    SELECT NU_ANO, 'MT', CO_PROVA_MT, TP_PRESENCA_MT, NU_NOTA_MT, CASE WHEN TX_RESPOSTAS_MT IS NULL OR TX_GABARITO_MT IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_MT), length(TX_GABARITO_MT)) + 1), lambda i: substr(TX_RESPOSTAS_MT, i, 1) = substr(TX_GABARITO_MT, i, 1))) AS INTEGER) END FROM exam
)
SELECT NU_ANO, area, CO_PROVA, count(*) AS candidatos, avg(nota) AS media_nota, stddev_pop(nota) AS desvio_nota, avg(ac) AS media_acertos
FROM s WHERE p = '1' AND nota IS NOT NULL GROUP BY 1, 2, 3
