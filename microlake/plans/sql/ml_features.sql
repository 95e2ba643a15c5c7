-- Regression input: scores, correct counts and essay label with NULL as 0.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT coalesce(NU_NOTA_CN, 0) AS nu_nota_cn, coalesce(NU_NOTA_CH, 0) AS nu_nota_ch, coalesce(NU_NOTA_LC, 0) AS nu_nota_lc,
       coalesce(NU_NOTA_MT, 0) AS nu_nota_mt, coalesce(CASE WHEN TX_RESPOSTAS_CN IS NULL OR TX_GABARITO_CN IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_CN), length(TX_GABARITO_CN)) + 1), lambda i: substr(TX_RESPOSTAS_CN, i, 1) = substr(TX_GABARITO_CN, i, 1))) AS INTEGER) END, 0) AS acertos_cn, coalesce(CASE WHEN TX_RESPOSTAS_CH IS NULL OR TX_GABARITO_CH IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_CH), length(TX_GABARITO_CH)) + 1), lambda i: substr(TX_RESPOSTAS_CH, i, 1) = substr(TX_GABARITO_CH, i, 1))) AS INTEGER) END, 0) AS acertos_ch,
       coalesce(CASE WHEN TX_RESPOSTAS_LC IS NULL OR TX_GABARITO_LC IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_LC), length(TX_GABARITO_LC)) + 1), lambda i: substr(TX_RESPOSTAS_LC, i, 1) = substr(TX_GABARITO_LC, i, 1))) AS INTEGER) END, 0) AS acertos_lc, coalesce(CASE WHEN TX_RESPOSTAS_MT IS NULL OR TX_GABARITO_MT IS NULL THEN NULL ELSE CAST(len(list_filter(range(1, least(length(TX_RESPOSTAS_MT), length(TX_GABARITO_MT)) + 1), lambda i: substr(TX_RESPOSTAS_MT, i, 1) = substr(TX_GABARITO_MT, i, 1))) AS INTEGER) END, 0) AS acertos_mt, coalesce(NU_NOTA_REDACAO, 0) AS label
FROM exam
