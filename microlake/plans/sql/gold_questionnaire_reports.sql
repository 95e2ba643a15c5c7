-- The four questionnaire reports in one table: composite score by edition and answer band.
WITH eligible AS (
    SELECT * FROM (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
    WHERE NO_MUNICIPIO_ESC IS NOT NULL AND SG_UF_ESC IS NOT NULL
      AND TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1'
), counted AS (SELECT * FROM (VALUES ('A', '0'), ('B', '1'), ('C', '2'), ('D', '3'), ('E', '4')) t(codigo, resposta)),
bands AS (
    SELECT 'celular' AS relatorio, * FROM counted UNION ALL SELECT 'computador', * FROM counted
    UNION ALL SELECT * FROM (VALUES ('internet', 'A', 'Não'), ('internet', 'B', 'Sim'), ('salario', 'A', '(A) Nenhuma renda'), ('salario', 'B', '(B) Até 1000'),
        ('salario', 'C', '(C) Entre 1000 e 1500'), ('salario', 'D', '(D) Entre 1500 e 2000'), ('salario', 'E', '(E) Entre 2000 e 2500'))
    UNION ALL SELECT 'salario', chr(c::INT), '(F) Acima 2500' FROM range(70, 82) t(c)
), answers AS (
    SELECT *, unnest([{'relatorio': 'celular', 'codigo': Q022}, {'relatorio': 'computador', 'codigo': Q024}, {'relatorio': 'internet', 'codigo': Q025}, {'relatorio': 'salario', 'codigo': Q006}], recursive := true)
    FROM eligible
)
SELECT relatorio, NU_ANO AS ano_prova, resposta,
       CASE relatorio WHEN 'computador' THEN (avg(NU_NOTA_CN) + avg(NU_NOTA_CH) + avg(NU_NOTA_LC) + avg(NU_NOTA_MT) + avg(NU_NOTA_REDACAO)) / 5
       ELSE (quantile_cont(NU_NOTA_CN, 0.5) + quantile_cont(NU_NOTA_CH, 0.5) + quantile_cont(NU_NOTA_LC, 0.5) + quantile_cont(NU_NOTA_MT, 0.5) + quantile_cont(NU_NOTA_REDACAO, 0.5)) / 5 END AS nota
FROM answers JOIN bands USING (relatorio, codigo)
GROUP BY relatorio, NU_ANO, resposta
