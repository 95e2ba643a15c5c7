-- Distinct questionnaire answer sets per edition among eligible candidates.
WITH exam AS (
    SELECT * FROM exam_entries
    UNION ALL BY NAME
    SELECT * EXCLUDE (IN_CERTIFICADO, NO_ENTIDADE_CERTIFICACAO, CO_UF_ENTIDADE_CERTIFICACAO, SG_UF_ENTIDADE_CERTIFICACAO,
        Q028, Q029, Q030, Q031, Q032, Q033, Q034, Q035, Q036, Q037, Q038, Q039, Q040, Q041, Q042, Q043, Q044, Q045,
        Q046, Q047, Q048, Q049, Q050) FROM exam_entries_legacy
), eligible AS (
    SELECT * FROM exam
    WHERE NO_MUNICIPIO_ESC IS NOT NULL AND SG_UF_ESC IS NOT NULL
      AND TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1' AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1'
)
SELECT NU_ANO, count(*) AS perfis FROM (
    SELECT DISTINCT NU_ANO, Q001, Q002, Q003, Q004, Q005, Q006, Q007, Q008, Q009, Q010, Q011, Q012, Q013, Q014,
           Q015, Q016, Q017, Q018, Q019, Q020, Q021, Q022, Q023, Q024, Q025, Q026, Q027
    FROM eligible
) GROUP BY 1
