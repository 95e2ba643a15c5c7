-- Share of operating schools with internet per state and year.
WITH d AS (SELECT DISTINCT * FROM school_census)
SELECT NU_ANO_CENSO, SG_UF, count(*) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = '1') AS ativas,
       count(*) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = '1' AND IN_INTERNET = '1') AS com_internet,
       CASE WHEN count(*) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = '1') > 0 THEN
            (count(*) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = '1' AND IN_INTERNET = '1')) / (count(*) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = '1')) END AS proporcao
FROM d GROUP BY 1, 2
