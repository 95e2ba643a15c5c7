-- Routed files per dataset and edition year named in the file.
WITH cand AS (
    SELECT l.* FROM landing_files l
    WHERE NOT l.PATH LIKE '%/' AND lower(l.FILE_NAME) LIKE '%.csv'
      AND NOT (l.ARCHIVE IS NULL AND l.FILE_NAME IN (SELECT ARCHIVE FROM landing_files WHERE ARCHIVE IS NOT NULL))
),
routed AS (
    SELECT *, CASE WHEN lower(FILE_NAME) LIKE '%enem%' THEN 'enem' WHEN lower(FILE_NAME) LIKE '%itens%' THEN 'itens-prova'
                   WHEN lower(FILE_NAME) LIKE '%ed_basica%' THEN 'censo-escolar' END AS dataset
    FROM cand
), y AS (SELECT CAST(range AS VARCHAR) AS ano FROM range(2016, 2022))
SELECT r.dataset, y.ano, r.dataset || '/' || regexp_replace(lower(r.FILE_NAME), '\s+', '_', 'g') AS target
FROM routed r JOIN y ON strpos(r.FILE_NAME, y.ano) > 0
