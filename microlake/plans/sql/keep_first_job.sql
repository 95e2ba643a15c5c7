-- One item row per edition, booklet and item id: the smallest position, ties broken on every column.
SELECT * FROM (SELECT *, nullif(regexp_extract(SOURCE_FILE, '([0-9]{4})', 1), '') AS ANO_PROVA FROM exam_items) QUALIFY row_number() OVER (PARTITION BY ANO_PROVA, CO_PROVA, CO_ITEM ORDER BY CO_POSICAO, CO_POSICAO ASC NULLS FIRST, SG_AREA ASC NULLS FIRST, CO_ITEM ASC NULLS FIRST, TX_GABARITO ASC NULLS FIRST, CO_HABILIDADE ASC NULLS FIRST, IN_ITEM_ABAN ASC NULLS FIRST, TX_MOTIVO_ABAN ASC NULLS FIRST, NU_PARAM_A ASC NULLS FIRST, NU_PARAM_B ASC NULLS FIRST, NU_PARAM_C ASC NULLS FIRST, TX_COR ASC NULLS FIRST, CO_PROVA ASC NULLS FIRST, TP_LINGUA ASC NULLS FIRST, IN_ITEM_ADAPTADO ASC NULLS FIRST, SOURCE_FILE ASC NULLS FIRST, ANO_PROVA ASC NULLS FIRST) = 1
