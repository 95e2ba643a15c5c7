-- Attendance, language and essay-status labels.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * FROM exam_entries_legacy
)
SELECT NU_INSCRICAO, NU_ANO,
  CASE TP_PRESENCA_CN WHEN '0' THEN 'Faltou à prova' WHEN '1' THEN 'Presente na prova' WHEN '2' THEN 'Eliminado na prova' END AS TP_PRESENCA_CN,
  CASE TP_PRESENCA_CH WHEN '0' THEN 'Faltou à prova' WHEN '1' THEN 'Presente na prova' WHEN '2' THEN 'Eliminado na prova' END AS TP_PRESENCA_CH,
  CASE TP_PRESENCA_LC WHEN '0' THEN 'Faltou à prova' WHEN '1' THEN 'Presente na prova' WHEN '2' THEN 'Eliminado na prova' END AS TP_PRESENCA_LC,
  CASE TP_PRESENCA_MT WHEN '0' THEN 'Faltou à prova' WHEN '1' THEN 'Presente na prova' WHEN '2' THEN 'Eliminado na prova' END AS TP_PRESENCA_MT,
  CASE TP_LINGUA WHEN '0' THEN 'Inglês' WHEN '1' THEN 'Espanhol' END AS TP_LINGUA,
  CASE TP_STATUS_REDACAO WHEN '1' THEN 'Sem problemas' WHEN '2' THEN 'Anulada' WHEN '3' THEN 'Cópia Texto Motivador'
       WHEN '4' THEN 'Em Branco' WHEN '6' THEN 'Fuga ao tema' WHEN '7' THEN 'Não atendimento ao tipo textual'
       WHEN '8' THEN 'Texto insuficiente' WHEN '9' THEN 'Parte desconectada' END AS TP_STATUS_REDACAO
FROM exam
