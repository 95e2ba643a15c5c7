-- Sheets per booklet and how many print a key that differs from the item bank.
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
),
keys AS (SELECT ANO_PROVA, area, CO_PROVA, string_agg(TX_GABARITO, '' ORDER BY idx) AS esperado FROM items WHERE idx IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.NU_ANO, s.area, s.CO_PROVA, count(*) AS folhas,
       count(*) FILTER (WHERE k.esperado IS NULL OR s.g <> k.esperado) AS divergentes
FROM sheets s LEFT JOIN keys k ON k.ANO_PROVA = s.NU_ANO AND k.area = s.area AND k.CO_PROVA = s.CO_PROVA
WHERE s.g IS NOT NULL AND s.CO_PROVA IS NOT NULL GROUP BY 1, 2, 3
