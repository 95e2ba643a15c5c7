-- Each school's attributes from its latest census year.
WITH d AS (SELECT DISTINCT CO_ENTIDADE, NU_ANO_CENSO, NO_ENTIDADE, CO_MUNICIPIO, SG_UF, TP_DEPENDENCIA, TP_SITUACAO_FUNCIONAMENTO FROM school_census)
SELECT CO_ENTIDADE, NU_ANO_CENSO AS ultimo_ano, NO_ENTIDADE, CO_MUNICIPIO, SG_UF, TP_DEPENDENCIA, TP_SITUACAO_FUNCIONAMENTO
FROM d QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE ORDER BY CAST(NU_ANO_CENSO AS INTEGER) DESC) = 1
