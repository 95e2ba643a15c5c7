-- Silver item bank: dense item renumbering per booklet, one row per item, info nested.
WITH r AS (
    SELECT regexp_extract(SOURCE_FILE, '([0-9]{4})', 1) AS ANO_PROVA, *, CAST(dense_rank() OVER (PARTITION BY regexp_extract(SOURCE_FILE, '([0-9]{4})', 1), SG_AREA, CO_PROVA ORDER BY CO_ITEM) AS VARCHAR) AS NEW_ITEM
    FROM exam_items
)
SELECT ANO_PROVA, CO_PROVA, NEW_ITEM AS CO_ITEM,
       {'CO_POSICAO': CO_POSICAO, 'TX_GABARITO': TX_GABARITO, 'NU_PARAM_A': NU_PARAM_A, 'NU_PARAM_B': NU_PARAM_B, 'NU_PARAM_C': NU_PARAM_C} AS INFO_ITEM
FROM r QUALIFY row_number() OVER (PARTITION BY ANO_PROVA, CO_PROVA, NEW_ITEM ORDER BY CO_POSICAO) = 1
