-- Yes, no and missing answers per census year and yes/no flag (NULL kept as missing).
WITH s AS (SELECT NU_ANO_CENSO, coalesce(COLUMNS('^IN_'), '') FROM school_census),
u AS (UNPIVOT s ON COLUMNS(* EXCLUDE (NU_ANO_CENSO)) INTO NAME flag VALUE v)
SELECT NU_ANO_CENSO, flag, count(*) FILTER (WHERE v = '1') AS sim, count(*) FILTER (WHERE v = '0') AS nao,
       count(*) FILTER (WHERE v NOT IN ('0', '1')) AS missing
FROM u WHERE flag <> 'IN_ALIMENTACAO' GROUP BY 1, 2
