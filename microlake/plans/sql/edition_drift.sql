-- Half the summed differences between the shares of each coded column's values in an edition and in the one before.
WITH exam AS (UNPIVOT (SELECT NU_ANO, coalesce(COLUMNS('^(IN_TREINEIRO|TP_[^S].*|TP_S[^E].*|Q00[1-46-9]|Q01.|Q02[0-7])$'), '(NULL)') FROM (FROM exam_entries UNION ALL BY NAME FROM exam_entries_legacy)) ON COLUMNS(* EXCLUDE NU_ANO) INTO NAME coluna VALUE codigo),
     schools AS (UNPIVOT (SELECT NU_ANO_CENSO, coalesce(COLUMNS('^(TP|IN)_'), '(NULL)') FROM school_census) ON COLUMNS(* EXCLUDE NU_ANO_CENSO) INTO NAME coluna VALUE codigo),
     held AS (SELECT 'enem' AS dataset, coluna, NU_ANO AS ano, codigo FROM exam
              UNION ALL SELECT 'censo-escolar', coluna, NU_ANO_CENSO, codigo FROM schools),
     counts AS (SELECT dataset, coluna, ano, codigo, count(*) AS n FROM held GROUP BY ALL),
     shares AS (SELECT dataset, coluna, ano, codigo, n / sum(n) OVER (PARTITION BY dataset, coluna, ano) AS share FROM counts),
     editions AS (SELECT dataset, ano, lag(ano) OVER (PARTITION BY dataset ORDER BY ano) AS ano_anterior FROM (SELECT DISTINCT dataset, ano FROM counts)),
     moved AS (SELECT s.dataset, s.coluna, e.ano, e.ano_anterior, s.codigo, sum(CASE WHEN s.ano = e.ano THEN share ELSE -share END) AS difference
               FROM editions e JOIN shares s ON s.dataset = e.dataset AND s.ano IN (e.ano, e.ano_anterior) WHERE e.ano_anterior IS NOT NULL GROUP BY ALL)
SELECT dataset, coluna, ano, ano_anterior, sum(abs(difference)) / 2 AS distancia FROM moved GROUP BY ALL
