-- Attempts and correct answers per item row of every booklet.
WITH items AS (
    SELECT *, CASE WHEN area = 'LC' AND pos BETWEEN 1 AND 5 AND TP_LINGUA = '0' THEN pos
          WHEN area = 'LC' AND pos BETWEEN 1 AND 5 AND TP_LINGUA = '1' THEN pos + 5
          WHEN area = 'LC' AND pos BETWEEN 6 AND 45 THEN pos + 5
          WHEN area = 'CH' THEN pos - 45 WHEN area = 'CN' THEN pos - 90 WHEN area = 'MT' THEN pos - 135 END AS idx FROM (
        SELECT *, regexp_extract(SOURCE_FILE, '([0-9]{4})', 1) AS ANO_PROVA, CASE WHEN pos BETWEEN 1 AND 45 THEN 'LC' WHEN pos BETWEEN 46 AND 90 THEN 'CH'
                WHEN pos BETWEEN 91 AND 135 THEN 'CN' WHEN pos BETWEEN 136 AND 180 THEN 'MT' END AS area
        FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(CO_POSICAO, '[0-9]+') THEN TRY_CAST(CO_POSICAO AS INTEGER) END AS pos FROM exam_items)
    )
), exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy),
sheets AS (
    SELECT NU_ANO, 'CN' AS area, TP_PRESENCA_CN AS p, CO_PROVA_CN AS CO_PROVA, TX_RESPOSTAS_CN AS r, TX_GABARITO_CN AS g FROM exam UNION ALL
    SELECT NU_ANO, 'CH', TP_PRESENCA_CH, CO_PROVA_CH, TX_RESPOSTAS_CH, TX_GABARITO_CH FROM exam UNION ALL
    SELECT NU_ANO, 'LC', TP_PRESENCA_LC, CO_PROVA_LC, TX_RESPOSTAS_LC, TX_GABARITO_LC FROM exam UNION ALL
    SELECT NU_ANO, 'MT', TP_PRESENCA_MT, CO_PROVA_MT, TX_RESPOSTAS_MT, TX_GABARITO_MT FROM exam
)
SELECT i.ANO_PROVA, i.CO_PROVA, i.CO_POSICAO, i.CO_ITEM, i.TP_LINGUA,
       count(s.r) FILTER (WHERE substr(s.r, i.idx, 1) <> '9') AS tentativas,
       count(s.r) FILTER (WHERE substr(s.r, i.idx, 1) <> '9' AND substr(s.r, i.idx, 1) = i.TX_GABARITO) AS acertos,
       CASE WHEN count(s.r) FILTER (WHERE substr(s.r, i.idx, 1) <> '9') > 0 THEN
            (count(s.r) FILTER (WHERE substr(s.r, i.idx, 1) <> '9' AND substr(s.r, i.idx, 1) = i.TX_GABARITO))
            / (count(s.r) FILTER (WHERE substr(s.r, i.idx, 1) <> '9')) END AS taxa
FROM items i LEFT JOIN sheets s
  ON s.NU_ANO = i.ANO_PROVA AND s.area = i.area AND s.CO_PROVA = i.CO_PROVA AND s.p = '1' AND s.r IS NOT NULL AND i.idx <= length(s.r)
GROUP BY 1, 2, 3, 4, 5
