-- Essays per status code and edition with their mean score.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * FROM exam_entries_legacy
)
SELECT NU_ANO, TP_STATUS_REDACAO, count(*) AS linhas, avg(NU_NOTA_REDACAO) AS media_redacao FROM exam GROUP BY 1, 2
