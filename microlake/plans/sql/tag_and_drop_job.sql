-- Item rows tagged with edition and table name, file name dropped.
SELECT CO_POSICAO, SG_AREA, CO_ITEM, TX_GABARITO, CO_HABILIDADE, IN_ITEM_ABAN, TX_MOTIVO_ABAN, NU_PARAM_A, NU_PARAM_B, NU_PARAM_C, TX_COR, CO_PROVA, TP_LINGUA, IN_ITEM_ADAPTADO, nullif(regexp_extract(SOURCE_FILE, '([0-9]{4})', 1), '') AS ANO_PROVA, 'itens-prova' AS TABELA FROM exam_items
