-- Versions of each school's name, administration and status over census years.
WITH d AS (SELECT DISTINCT CO_ENTIDADE, CAST(NU_ANO_CENSO AS INTEGER) AS y, NO_ENTIDADE, TP_DEPENDENCIA, TP_SITUACAO_FUNCIONAMENTO FROM school_census),
m AS (
    SELECT *, CASE WHEN lag(y) OVER w IS NULL
                     OR (lag(NO_ENTIDADE) OVER w IS DISTINCT FROM NO_ENTIDADE)
                     OR (lag(TP_DEPENDENCIA) OVER w IS DISTINCT FROM TP_DEPENDENCIA)
                     OR (lag(TP_SITUACAO_FUNCIONAMENTO) OVER w IS DISTINCT FROM TP_SITUACAO_FUNCIONAMENTO) THEN 1 ELSE 0 END AS s
    FROM d WINDOW w AS (PARTITION BY CO_ENTIDADE ORDER BY y)
),
v AS (SELECT *, sum(s) OVER (PARTITION BY CO_ENTIDADE ORDER BY y ROWS UNBOUNDED PRECEDING) AS ver FROM m),
g AS (
    SELECT CO_ENTIDADE, ver, min(y) AS inicio, max(y) AS fim, any_value(NO_ENTIDADE) AS NO_ENTIDADE,
           any_value(TP_DEPENDENCIA) AS TP_DEPENDENCIA, any_value(TP_SITUACAO_FUNCIONAMENTO) AS TP_SITUACAO_FUNCIONAMENTO
    FROM v GROUP BY 1, 2
)
SELECT CO_ENTIDADE, CAST(inicio AS VARCHAR) AS inicio, CAST(fim AS VARCHAR) AS fim, NO_ENTIDADE, TP_DEPENDENCIA, TP_SITUACAO_FUNCIONAMENTO,
       ver = max(ver) OVER (PARTITION BY CO_ENTIDADE) AS atual
FROM g
