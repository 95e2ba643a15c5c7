-- Essays and mean competence scores per edition and essay status.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_ANO,
       CASE TP_STATUS_REDACAO WHEN '1' THEN 'Sem problemas' WHEN '2' THEN 'Anulada' WHEN '3' THEN 'Cópia Texto Motivador'
            WHEN '4' THEN 'Em Branco' WHEN '6' THEN 'Fuga ao tema' WHEN '7' THEN 'Não atendimento ao tipo textual'
            WHEN '8' THEN 'Texto insuficiente' WHEN '9' THEN 'Parte desconectada' END AS situacao,
       count(*) AS redacoes, avg(NU_NOTA_COMP1) AS media_comp1, avg(NU_NOTA_COMP2) AS media_comp2, avg(NU_NOTA_COMP3) AS media_comp3,
       avg(NU_NOTA_COMP4) AS media_comp4, avg(NU_NOTA_COMP5) AS media_comp5, avg(NU_NOTA_REDACAO) AS media_redacao
FROM exam WHERE TP_STATUS_REDACAO IS NOT NULL GROUP BY 1, 2
