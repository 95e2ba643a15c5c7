-- Dense item numbering within edition, area and booklet.
SELECT ANO_PROVA, SG_AREA, CO_PROVA, CO_ITEM AS CO_ITEM_ORIGINAL, CAST(dense_rank() OVER (PARTITION BY ANO_PROVA, SG_AREA, CO_PROVA ORDER BY CO_ITEM) AS VARCHAR) AS CO_ITEM, CO_POSICAO FROM (SELECT *, nullif(regexp_extract(SOURCE_FILE, '([0-9]{4})', 1), '') AS ANO_PROVA FROM exam_items)
