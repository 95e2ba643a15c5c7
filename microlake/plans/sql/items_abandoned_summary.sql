-- Distinct and abandoned items per edition and area.
SELECT regexp_extract(SOURCE_FILE, '([0-9]{4})', 1) AS ano, SG_AREA, count(DISTINCT CO_ITEM) AS itens, count(DISTINCT CO_ITEM) FILTER (WHERE IN_ITEM_ABAN = '1') AS abandonados
FROM exam_items GROUP BY 1, 2
