-- Registrations, full attendance, full absence and eliminations per edition and test state.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * FROM exam_entries_legacy
)
SELECT NU_ANO, SG_UF_PROVA, count(*) AS inscritos,
       count(*) FILTER (WHERE TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1') AS presentes,
       count(*) FILTER (WHERE TP_PRESENCA_CN = '0' AND TP_PRESENCA_CH = '0' AND TP_PRESENCA_LC = '0' AND TP_PRESENCA_MT = '0') AS ausentes,
       count(*) FILTER (WHERE TP_PRESENCA_CN = '2' OR TP_PRESENCA_CH = '2' OR TP_PRESENCA_LC = '2' OR TP_PRESENCA_MT = '2') AS eliminados
FROM exam GROUP BY 1, 2
