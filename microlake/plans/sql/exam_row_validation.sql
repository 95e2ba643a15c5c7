-- One row per raw exam row and failed rule.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy), r AS (
    SELECT NU_INSCRICAO, SOURCE_FILE, [
        CASE WHEN NU_ANO <> nullif(regexp_extract(SOURCE_FILE, '([0-9]{4})', 1), '') THEN 'late' END,
        CASE WHEN NU_NOTA_REDACAO IS NOT NULL AND NU_NOTA_COMP1 IS NOT NULL AND NU_NOTA_COMP2 IS NOT NULL AND NU_NOTA_COMP3 IS NOT NULL
                  AND NU_NOTA_COMP4 IS NOT NULL AND NU_NOTA_COMP5 IS NOT NULL
                  AND NU_NOTA_REDACAO <> NU_NOTA_COMP1 + NU_NOTA_COMP2 + NU_NOTA_COMP3 + NU_NOTA_COMP4 + NU_NOTA_COMP5 THEN 'essay_total' END,
        CASE WHEN coalesce(NOT (NU_NOTA_CN BETWEEN 0 AND 1000), false) OR coalesce(NOT (NU_NOTA_CH BETWEEN 0 AND 1000), false)
                  OR coalesce(NOT (NU_NOTA_LC BETWEEN 0 AND 1000), false) OR coalesce(NOT (NU_NOTA_MT BETWEEN 0 AND 1000), false)
                  OR coalesce(NOT (NU_NOTA_REDACAO BETWEEN 0 AND 1000), false) OR coalesce(NOT (NU_NOTA_COMP1 BETWEEN 0 AND 1000), false)
                  OR coalesce(NOT (NU_NOTA_COMP2 BETWEEN 0 AND 1000), false) OR coalesce(NOT (NU_NOTA_COMP3 BETWEEN 0 AND 1000), false)
                  OR coalesce(NOT (NU_NOTA_COMP4 BETWEEN 0 AND 1000), false) OR coalesce(NOT (NU_NOTA_COMP5 BETWEEN 0 AND 1000), false)
             THEN 'score_range' END,
        CASE WHEN (TP_PRESENCA_CN = '1' AND (TX_RESPOSTAS_CN IS NULL OR TX_GABARITO_CN IS NULL))
                  OR (TP_PRESENCA_CH = '1' AND (TX_RESPOSTAS_CH IS NULL OR TX_GABARITO_CH IS NULL))
                  OR (TP_PRESENCA_LC = '1' AND (TX_RESPOSTAS_LC IS NULL OR TX_GABARITO_LC IS NULL))
                  OR (TP_PRESENCA_MT = '1' AND (TX_RESPOSTAS_MT IS NULL OR TX_GABARITO_MT IS NULL)) THEN 'missing_sheet' END,
        CASE WHEN coalesce(length(TX_RESPOSTAS_CN) <> length(TX_GABARITO_CN), false) OR coalesce(length(TX_RESPOSTAS_CH) <> length(TX_GABARITO_CH), false)
                  OR coalesce(length(TX_RESPOSTAS_LC) <> length(TX_GABARITO_LC), false) OR coalesce(length(TX_RESPOSTAS_MT) <> length(TX_GABARITO_MT), false)
             THEN 'sheet_length' END,
        CASE WHEN false  OR (Q001 IS NOT NULL AND Q001 NOT IN ('A','B','C','D','E','F','G','H')) OR (Q002 IS NOT NULL AND Q002 NOT IN ('A','B','C','D','E','F','G','H')) OR (Q003 IS NOT NULL AND Q003 NOT IN ('A','B','C','D','E','F')) OR (Q004 IS NOT NULL AND Q004 NOT IN ('A','B','C','D','E','F')) OR (Q006 IS NOT NULL AND Q006 NOT IN ('A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q')) OR (Q007 IS NOT NULL AND Q007 NOT IN ('A','B','C','D','E')) OR (Q008 IS NOT NULL AND Q008 NOT IN ('A','B','C','D','E')) OR (Q009 IS NOT NULL AND Q009 NOT IN ('A','B','C','D','E')) OR (Q010 IS NOT NULL AND Q010 NOT IN ('A','B','C','D','E')) OR (Q011 IS NOT NULL AND Q011 NOT IN ('A','B','C','D','E')) OR (Q012 IS NOT NULL AND Q012 NOT IN ('A','B','C','D','E')) OR (Q013 IS NOT NULL AND Q013 NOT IN ('A','B','C','D','E')) OR (Q014 IS NOT NULL AND Q014 NOT IN ('A','B','C','D','E')) OR (Q015 IS NOT NULL AND Q015 NOT IN ('A','B','C','D','E')) OR (Q016 IS NOT NULL AND Q016 NOT IN ('A','B','C','D','E')) OR (Q017 IS NOT NULL AND Q017 NOT IN ('A','B','C','D','E')) OR (Q018 IS NOT NULL AND Q018 NOT IN ('A','B','C','D','E')) OR (Q019 IS NOT NULL AND Q019 NOT IN ('A','B','C','D','E')) OR (Q020 IS NOT NULL AND Q020 NOT IN ('A','B','C','D','E')) OR (Q021 IS NOT NULL AND Q021 NOT IN ('A','B')) OR (Q022 IS NOT NULL AND Q022 NOT IN ('A','B','C','D','E')) OR (Q023 IS NOT NULL AND Q023 NOT IN ('A','B')) OR (Q024 IS NOT NULL AND Q024 NOT IN ('A','B','C','D','E')) OR (Q025 IS NOT NULL AND Q025 NOT IN ('A','B')) OR (Q026 IS NOT NULL AND Q026 NOT IN ('A','B','C','D')) OR (Q027 IS NOT NULL AND Q027 NOT IN ('A','B','C','D','E','F')) THEN 'bad_code' END
    ] AS reasons FROM exam
)
SELECT NU_INSCRICAO, SOURCE_FILE, motivo FROM (SELECT NU_INSCRICAO, SOURCE_FILE, unnest(reasons) AS motivo FROM r) WHERE motivo IS NOT NULL
