-- Place of every candidate by mean score, nationwide and in the test state.
WITH exam AS (SELECT DISTINCT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, TP_PRESENCA_CN, TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO, coalesce(TRY_CAST(regexp_extract(SOURCE_FILE, '[0-9]{4}') AS INT), -1) AS file_year FROM (FROM exam_entries UNION ALL BY NAME FROM exam_entries_legacy)),
     latest AS (SELECT * FROM exam QUALIFY file_year = max(file_year) OVER (PARTITION BY NU_INSCRICAO)),
     once AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY NU_INSCRICAO) = 1),
     ranked AS (SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, round((NU_NOTA_CN::DECIMAL(12, 4) + NU_NOTA_CH::DECIMAL(12, 4) + NU_NOTA_LC::DECIMAL(12, 4) + NU_NOTA_MT::DECIMAL(12, 4) + NU_NOTA_REDACAO::DECIMAL(12, 4))::DECIMAL(18, 6) * 0.2::DECIMAL(3, 1), 4)::DOUBLE AS nota
                FROM once WHERE TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1')
SELECT *, rank() OVER (PARTITION BY NU_ANO ORDER BY nota DESC) AS posicao, rank() OVER (PARTITION BY NU_ANO, SG_UF_PROVA ORDER BY nota DESC) AS posicao_uf
FROM ranked WHERE nota IS NOT NULL
