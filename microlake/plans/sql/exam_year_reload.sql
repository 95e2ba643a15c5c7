-- Rows per edition of the silver item table after a single full load.
WITH r AS (
    SELECT regexp_extract(SOURCE_FILE, '([0-9]{4})', 1) AS ANO_PROVA, *, dense_rank() OVER (PARTITION BY regexp_extract(SOURCE_FILE, '([0-9]{4})', 1), SG_AREA, CO_PROVA ORDER BY CO_ITEM) AS NEW_ITEM
    FROM exam_items
)
SELECT ANO_PROVA, count(*) AS linhas FROM (SELECT DISTINCT ANO_PROVA, CO_PROVA, NEW_ITEM FROM r) GROUP BY 1
