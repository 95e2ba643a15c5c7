-- Questionnaire answers under their gold names.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO, Q001 AS SERIE_PAI_ESTUDOU, Q002 AS SERIE_MAE_ESTUDOU, Q003 AS OCUPACAO_PAI, Q004 AS OCUPACAO_MAE, Q005 AS PESSOAS_NA_RESIDENCIA, Q006 AS RENDA_FAMILIAR, Q007 AS POSSUI_EMPREGADO_DOMESTICO, Q008 AS RESIDENCIA_POSSUI_BANHEIRO, Q009 AS RESIDENCIA_POSSUI_QUARTOS, Q010 AS POSSUI_CARROS, Q011 AS POSSUI_MOTOCICLETA, Q012 AS POSSUI_GELADEIRA, Q013 AS POSSUI_FREEZER, Q014 AS POSSUI_MAQUINA_LAVAR, Q015 AS POSSUI_MAQUINA_SECAR, Q016 AS POSSUI_MICRO_ONDAS, Q017 AS POSSUI_LAVAR_LOUCA, Q018 AS POSSUI_ASPIRADOR_PO, Q019 AS POSSUI_TV, Q020 AS POSSUI_DVD, Q021 AS POSSUI_TV_ASSINATURA, Q022 AS POSSUI_CELULAR, Q023 AS POSSUI_TELEFONE_FIXO, Q024 AS POSSUI_COMPUTADOR, Q025 AS POSSUI_INTERNET, Q026 AS CONCLUIU_ENSINO_MEDIO, Q027 AS TIPO_ESCOLA_FREQUENTADA FROM exam
