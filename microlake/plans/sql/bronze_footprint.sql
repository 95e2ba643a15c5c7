-- Stored GiB per bronze dataset.
WITH cand AS (
    SELECT l.* FROM landing_files l
    WHERE NOT l.PATH LIKE '%/' AND lower(l.FILE_NAME) LIKE '%.csv'
      AND NOT (l.ARCHIVE IS NULL AND l.FILE_NAME IN (SELECT ARCHIVE FROM landing_files WHERE ARCHIVE IS NOT NULL))
),
routed AS (
    SELECT *, CASE WHEN lower(FILE_NAME) LIKE '%enem%' THEN 'enem' WHEN lower(FILE_NAME) LIKE '%itens%' THEN 'itens-prova'
                   WHEN lower(FILE_NAME) LIKE '%ed_basica%' THEN 'censo-escolar' END AS dataset
    FROM cand
)
SELECT dataset AS "table", sum(BYTES) / (1024.0 * 1024 * 1024) AS size FROM routed GROUP BY 1 ORDER BY 2 DESC
