-- Items used in two or more editions.
WITH d AS (SELECT DISTINCT CO_ITEM, regexp_extract(SOURCE_FILE, '([0-9]{4})', 1) AS ano, CO_PROVA FROM exam_items)
SELECT CO_ITEM, count(DISTINCT ano) AS edicoes, min(ano) AS primeira, max(ano) AS ultima, count(*) AS cadernos
FROM d GROUP BY 1 HAVING count(DISTINCT ano) >= 2
