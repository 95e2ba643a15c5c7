-- Registrations delivered more than once: rows, distinct contents and files.
WITH r AS (
    SELECT NU_INSCRICAO, SOURCE_FILE, 0 AS legacy, to_json({'NU_INSCRICAO': NU_INSCRICAO, 'NU_ANO': NU_ANO, 'TP_FAIXA_ETARIA': TP_FAIXA_ETARIA, 'TP_SEXO': TP_SEXO, 'TP_ESTADO_CIVIL': TP_ESTADO_CIVIL, 'TP_COR_RACA': TP_COR_RACA, 'TP_NACIONALIDADE': TP_NACIONALIDADE, 'TP_ST_CONCLUSAO': TP_ST_CONCLUSAO, 'TP_ANO_CONCLUIU': TP_ANO_CONCLUIU, 'TP_ESCOLA': TP_ESCOLA, 'TP_ENSINO': TP_ENSINO, 'IN_TREINEIRO': IN_TREINEIRO, 'CO_MUNICIPIO_ESC': CO_MUNICIPIO_ESC, 'NO_MUNICIPIO_ESC': NO_MUNICIPIO_ESC, 'CO_UF_ESC': CO_UF_ESC, 'SG_UF_ESC': SG_UF_ESC, 'TP_DEPENDENCIA_ADM_ESC': TP_DEPENDENCIA_ADM_ESC, 'TP_LOCALIZACAO_ESC': TP_LOCALIZACAO_ESC, 'TP_SIT_FUNC_ESC': TP_SIT_FUNC_ESC, 'CO_MUNICIPIO_PROVA': CO_MUNICIPIO_PROVA, 'NO_MUNICIPIO_PROVA': NO_MUNICIPIO_PROVA, 'CO_UF_PROVA': CO_UF_PROVA, 'SG_UF_PROVA': SG_UF_PROVA, 'TP_PRESENCA_CN': TP_PRESENCA_CN, 'TP_PRESENCA_CH': TP_PRESENCA_CH, 'TP_PRESENCA_LC': TP_PRESENCA_LC, 'TP_PRESENCA_MT': TP_PRESENCA_MT, 'CO_PROVA_CN': CO_PROVA_CN, 'CO_PROVA_CH': CO_PROVA_CH, 'CO_PROVA_LC': CO_PROVA_LC, 'CO_PROVA_MT': CO_PROVA_MT, 'NU_NOTA_CN': NU_NOTA_CN, 'NU_NOTA_CH': NU_NOTA_CH, 'NU_NOTA_LC': NU_NOTA_LC, 'NU_NOTA_MT': NU_NOTA_MT, 'TX_RESPOSTAS_CN': TX_RESPOSTAS_CN, 'TX_RESPOSTAS_CH': TX_RESPOSTAS_CH, 'TX_RESPOSTAS_LC': TX_RESPOSTAS_LC, 'TX_RESPOSTAS_MT': TX_RESPOSTAS_MT, 'TP_LINGUA': TP_LINGUA, 'TX_GABARITO_CN': TX_GABARITO_CN, 'TX_GABARITO_CH': TX_GABARITO_CH, 'TX_GABARITO_LC': TX_GABARITO_LC, 'TX_GABARITO_MT': TX_GABARITO_MT, 'TP_STATUS_REDACAO': TP_STATUS_REDACAO, 'NU_NOTA_COMP1': NU_NOTA_COMP1, 'NU_NOTA_COMP2': NU_NOTA_COMP2, 'NU_NOTA_COMP3': NU_NOTA_COMP3, 'NU_NOTA_COMP4': NU_NOTA_COMP4, 'NU_NOTA_COMP5': NU_NOTA_COMP5, 'NU_NOTA_REDACAO': NU_NOTA_REDACAO, 'Q001': Q001, 'Q002': Q002, 'Q003': Q003, 'Q004': Q004, 'Q005': Q005, 'Q006': Q006, 'Q007': Q007, 'Q008': Q008, 'Q009': Q009, 'Q010': Q010, 'Q011': Q011, 'Q012': Q012, 'Q013': Q013, 'Q014': Q014, 'Q015': Q015, 'Q016': Q016, 'Q017': Q017, 'Q018': Q018, 'Q019': Q019, 'Q020': Q020, 'Q021': Q021, 'Q022': Q022, 'Q023': Q023, 'Q024': Q024, 'Q025': Q025, 'Q026': Q026, 'Q027': Q027, 'SOURCE_FILE': SOURCE_FILE}) AS shared_row, to_json({'NU_INSCRICAO': NU_INSCRICAO, 'NU_ANO': NU_ANO, 'TP_FAIXA_ETARIA': TP_FAIXA_ETARIA, 'TP_SEXO': TP_SEXO, 'TP_ESTADO_CIVIL': TP_ESTADO_CIVIL, 'TP_COR_RACA': TP_COR_RACA, 'TP_NACIONALIDADE': TP_NACIONALIDADE, 'TP_ST_CONCLUSAO': TP_ST_CONCLUSAO, 'TP_ANO_CONCLUIU': TP_ANO_CONCLUIU, 'TP_ESCOLA': TP_ESCOLA, 'TP_ENSINO': TP_ENSINO, 'IN_TREINEIRO': IN_TREINEIRO, 'CO_MUNICIPIO_ESC': CO_MUNICIPIO_ESC, 'NO_MUNICIPIO_ESC': NO_MUNICIPIO_ESC, 'CO_UF_ESC': CO_UF_ESC, 'SG_UF_ESC': SG_UF_ESC, 'TP_DEPENDENCIA_ADM_ESC': TP_DEPENDENCIA_ADM_ESC, 'TP_LOCALIZACAO_ESC': TP_LOCALIZACAO_ESC, 'TP_SIT_FUNC_ESC': TP_SIT_FUNC_ESC, 'CO_MUNICIPIO_PROVA': CO_MUNICIPIO_PROVA, 'NO_MUNICIPIO_PROVA': NO_MUNICIPIO_PROVA, 'CO_UF_PROVA': CO_UF_PROVA, 'SG_UF_PROVA': SG_UF_PROVA, 'TP_PRESENCA_CN': TP_PRESENCA_CN, 'TP_PRESENCA_CH': TP_PRESENCA_CH, 'TP_PRESENCA_LC': TP_PRESENCA_LC, 'TP_PRESENCA_MT': TP_PRESENCA_MT, 'CO_PROVA_CN': CO_PROVA_CN, 'CO_PROVA_CH': CO_PROVA_CH, 'CO_PROVA_LC': CO_PROVA_LC, 'CO_PROVA_MT': CO_PROVA_MT, 'NU_NOTA_CN': NU_NOTA_CN, 'NU_NOTA_CH': NU_NOTA_CH, 'NU_NOTA_LC': NU_NOTA_LC, 'NU_NOTA_MT': NU_NOTA_MT, 'TX_RESPOSTAS_CN': TX_RESPOSTAS_CN, 'TX_RESPOSTAS_CH': TX_RESPOSTAS_CH, 'TX_RESPOSTAS_LC': TX_RESPOSTAS_LC, 'TX_RESPOSTAS_MT': TX_RESPOSTAS_MT, 'TP_LINGUA': TP_LINGUA, 'TX_GABARITO_CN': TX_GABARITO_CN, 'TX_GABARITO_CH': TX_GABARITO_CH, 'TX_GABARITO_LC': TX_GABARITO_LC, 'TX_GABARITO_MT': TX_GABARITO_MT, 'TP_STATUS_REDACAO': TP_STATUS_REDACAO, 'NU_NOTA_COMP1': NU_NOTA_COMP1, 'NU_NOTA_COMP2': NU_NOTA_COMP2, 'NU_NOTA_COMP3': NU_NOTA_COMP3, 'NU_NOTA_COMP4': NU_NOTA_COMP4, 'NU_NOTA_COMP5': NU_NOTA_COMP5, 'NU_NOTA_REDACAO': NU_NOTA_REDACAO, 'Q001': Q001, 'Q002': Q002, 'Q003': Q003, 'Q004': Q004, 'Q005': Q005, 'Q006': Q006, 'Q007': Q007, 'Q008': Q008, 'Q009': Q009, 'Q010': Q010, 'Q011': Q011, 'Q012': Q012, 'Q013': Q013, 'Q014': Q014, 'Q015': Q015, 'Q016': Q016, 'Q017': Q017, 'Q018': Q018, 'Q019': Q019, 'Q020': Q020, 'Q021': Q021, 'Q022': Q022, 'Q023': Q023, 'Q024': Q024, 'Q025': Q025, 'Q026': Q026, 'Q027': Q027, 'SOURCE_FILE': SOURCE_FILE, 'IN_CERTIFICADO': NULL, 'NO_ENTIDADE_CERTIFICACAO': NULL, 'CO_UF_ENTIDADE_CERTIFICACAO': NULL, 'SG_UF_ENTIDADE_CERTIFICACAO': NULL, 'Q028': NULL, 'Q029': NULL, 'Q030': NULL, 'Q031': NULL, 'Q032': NULL, 'Q033': NULL, 'Q034': NULL, 'Q035': NULL, 'Q036': NULL, 'Q037': NULL, 'Q038': NULL, 'Q039': NULL, 'Q040': NULL, 'Q041': NULL, 'Q042': NULL, 'Q043': NULL, 'Q044': NULL, 'Q045': NULL, 'Q046': NULL, 'Q047': NULL, 'Q048': NULL, 'Q049': NULL, 'Q050': NULL}) AS full_row FROM exam_entries
    UNION ALL
    SELECT NU_INSCRICAO, SOURCE_FILE, 1, to_json({'NU_INSCRICAO': NU_INSCRICAO, 'NU_ANO': NU_ANO, 'TP_FAIXA_ETARIA': TP_FAIXA_ETARIA, 'TP_SEXO': TP_SEXO, 'TP_ESTADO_CIVIL': TP_ESTADO_CIVIL, 'TP_COR_RACA': TP_COR_RACA, 'TP_NACIONALIDADE': TP_NACIONALIDADE, 'TP_ST_CONCLUSAO': TP_ST_CONCLUSAO, 'TP_ANO_CONCLUIU': TP_ANO_CONCLUIU, 'TP_ESCOLA': TP_ESCOLA, 'TP_ENSINO': TP_ENSINO, 'IN_TREINEIRO': IN_TREINEIRO, 'CO_MUNICIPIO_ESC': CO_MUNICIPIO_ESC, 'NO_MUNICIPIO_ESC': NO_MUNICIPIO_ESC, 'CO_UF_ESC': CO_UF_ESC, 'SG_UF_ESC': SG_UF_ESC, 'TP_DEPENDENCIA_ADM_ESC': TP_DEPENDENCIA_ADM_ESC, 'TP_LOCALIZACAO_ESC': TP_LOCALIZACAO_ESC, 'TP_SIT_FUNC_ESC': TP_SIT_FUNC_ESC, 'CO_MUNICIPIO_PROVA': CO_MUNICIPIO_PROVA, 'NO_MUNICIPIO_PROVA': NO_MUNICIPIO_PROVA, 'CO_UF_PROVA': CO_UF_PROVA, 'SG_UF_PROVA': SG_UF_PROVA, 'TP_PRESENCA_CN': TP_PRESENCA_CN, 'TP_PRESENCA_CH': TP_PRESENCA_CH, 'TP_PRESENCA_LC': TP_PRESENCA_LC, 'TP_PRESENCA_MT': TP_PRESENCA_MT, 'CO_PROVA_CN': CO_PROVA_CN, 'CO_PROVA_CH': CO_PROVA_CH, 'CO_PROVA_LC': CO_PROVA_LC, 'CO_PROVA_MT': CO_PROVA_MT, 'NU_NOTA_CN': NU_NOTA_CN, 'NU_NOTA_CH': NU_NOTA_CH, 'NU_NOTA_LC': NU_NOTA_LC, 'NU_NOTA_MT': NU_NOTA_MT, 'TX_RESPOSTAS_CN': TX_RESPOSTAS_CN, 'TX_RESPOSTAS_CH': TX_RESPOSTAS_CH, 'TX_RESPOSTAS_LC': TX_RESPOSTAS_LC, 'TX_RESPOSTAS_MT': TX_RESPOSTAS_MT, 'TP_LINGUA': TP_LINGUA, 'TX_GABARITO_CN': TX_GABARITO_CN, 'TX_GABARITO_CH': TX_GABARITO_CH, 'TX_GABARITO_LC': TX_GABARITO_LC, 'TX_GABARITO_MT': TX_GABARITO_MT, 'TP_STATUS_REDACAO': TP_STATUS_REDACAO, 'NU_NOTA_COMP1': NU_NOTA_COMP1, 'NU_NOTA_COMP2': NU_NOTA_COMP2, 'NU_NOTA_COMP3': NU_NOTA_COMP3, 'NU_NOTA_COMP4': NU_NOTA_COMP4, 'NU_NOTA_COMP5': NU_NOTA_COMP5, 'NU_NOTA_REDACAO': NU_NOTA_REDACAO, 'Q001': Q001, 'Q002': Q002, 'Q003': Q003, 'Q004': Q004, 'Q005': Q005, 'Q006': Q006, 'Q007': Q007, 'Q008': Q008, 'Q009': Q009, 'Q010': Q010, 'Q011': Q011, 'Q012': Q012, 'Q013': Q013, 'Q014': Q014, 'Q015': Q015, 'Q016': Q016, 'Q017': Q017, 'Q018': Q018, 'Q019': Q019, 'Q020': Q020, 'Q021': Q021, 'Q022': Q022, 'Q023': Q023, 'Q024': Q024, 'Q025': Q025, 'Q026': Q026, 'Q027': Q027, 'SOURCE_FILE': SOURCE_FILE}), to_json({'NU_INSCRICAO': NU_INSCRICAO, 'NU_ANO': NU_ANO, 'TP_FAIXA_ETARIA': TP_FAIXA_ETARIA, 'TP_SEXO': TP_SEXO, 'TP_ESTADO_CIVIL': TP_ESTADO_CIVIL, 'TP_COR_RACA': TP_COR_RACA, 'TP_NACIONALIDADE': TP_NACIONALIDADE, 'TP_ST_CONCLUSAO': TP_ST_CONCLUSAO, 'TP_ANO_CONCLUIU': TP_ANO_CONCLUIU, 'TP_ESCOLA': TP_ESCOLA, 'TP_ENSINO': TP_ENSINO, 'IN_TREINEIRO': IN_TREINEIRO, 'CO_MUNICIPIO_ESC': CO_MUNICIPIO_ESC, 'NO_MUNICIPIO_ESC': NO_MUNICIPIO_ESC, 'CO_UF_ESC': CO_UF_ESC, 'SG_UF_ESC': SG_UF_ESC, 'TP_DEPENDENCIA_ADM_ESC': TP_DEPENDENCIA_ADM_ESC, 'TP_LOCALIZACAO_ESC': TP_LOCALIZACAO_ESC, 'TP_SIT_FUNC_ESC': TP_SIT_FUNC_ESC, 'CO_MUNICIPIO_PROVA': CO_MUNICIPIO_PROVA, 'NO_MUNICIPIO_PROVA': NO_MUNICIPIO_PROVA, 'CO_UF_PROVA': CO_UF_PROVA, 'SG_UF_PROVA': SG_UF_PROVA, 'TP_PRESENCA_CN': TP_PRESENCA_CN, 'TP_PRESENCA_CH': TP_PRESENCA_CH, 'TP_PRESENCA_LC': TP_PRESENCA_LC, 'TP_PRESENCA_MT': TP_PRESENCA_MT, 'CO_PROVA_CN': CO_PROVA_CN, 'CO_PROVA_CH': CO_PROVA_CH, 'CO_PROVA_LC': CO_PROVA_LC, 'CO_PROVA_MT': CO_PROVA_MT, 'NU_NOTA_CN': NU_NOTA_CN, 'NU_NOTA_CH': NU_NOTA_CH, 'NU_NOTA_LC': NU_NOTA_LC, 'NU_NOTA_MT': NU_NOTA_MT, 'TX_RESPOSTAS_CN': TX_RESPOSTAS_CN, 'TX_RESPOSTAS_CH': TX_RESPOSTAS_CH, 'TX_RESPOSTAS_LC': TX_RESPOSTAS_LC, 'TX_RESPOSTAS_MT': TX_RESPOSTAS_MT, 'TP_LINGUA': TP_LINGUA, 'TX_GABARITO_CN': TX_GABARITO_CN, 'TX_GABARITO_CH': TX_GABARITO_CH, 'TX_GABARITO_LC': TX_GABARITO_LC, 'TX_GABARITO_MT': TX_GABARITO_MT, 'TP_STATUS_REDACAO': TP_STATUS_REDACAO, 'NU_NOTA_COMP1': NU_NOTA_COMP1, 'NU_NOTA_COMP2': NU_NOTA_COMP2, 'NU_NOTA_COMP3': NU_NOTA_COMP3, 'NU_NOTA_COMP4': NU_NOTA_COMP4, 'NU_NOTA_COMP5': NU_NOTA_COMP5, 'NU_NOTA_REDACAO': NU_NOTA_REDACAO, 'Q001': Q001, 'Q002': Q002, 'Q003': Q003, 'Q004': Q004, 'Q005': Q005, 'Q006': Q006, 'Q007': Q007, 'Q008': Q008, 'Q009': Q009, 'Q010': Q010, 'Q011': Q011, 'Q012': Q012, 'Q013': Q013, 'Q014': Q014, 'Q015': Q015, 'Q016': Q016, 'Q017': Q017, 'Q018': Q018, 'Q019': Q019, 'Q020': Q020, 'Q021': Q021, 'Q022': Q022, 'Q023': Q023, 'Q024': Q024, 'Q025': Q025, 'Q026': Q026, 'Q027': Q027, 'SOURCE_FILE': SOURCE_FILE, 'IN_CERTIFICADO': IN_CERTIFICADO, 'NO_ENTIDADE_CERTIFICACAO': NO_ENTIDADE_CERTIFICACAO, 'CO_UF_ENTIDADE_CERTIFICACAO': CO_UF_ENTIDADE_CERTIFICACAO, 'SG_UF_ENTIDADE_CERTIFICACAO': SG_UF_ENTIDADE_CERTIFICACAO, 'Q028': Q028, 'Q029': Q029, 'Q030': Q030, 'Q031': Q031, 'Q032': Q032, 'Q033': Q033, 'Q034': Q034, 'Q035': Q035, 'Q036': Q036, 'Q037': Q037, 'Q038': Q038, 'Q039': Q039, 'Q040': Q040, 'Q041': Q041, 'Q042': Q042, 'Q043': Q043, 'Q044': Q044, 'Q045': Q045, 'Q046': Q046, 'Q047': Q047, 'Q048': Q048, 'Q049': Q049, 'Q050': Q050}) FROM exam_entries_legacy
)
SELECT NU_INSCRICAO, count(*) AS linhas,
       CASE WHEN max(legacy) = 1 AND min(legacy) = 0 THEN count(DISTINCT shared_row) ELSE count(DISTINCT full_row) END AS versoes,
       count(DISTINCT SOURCE_FILE) AS arquivos, min(SOURCE_FILE) AS primeiro, max(SOURCE_FILE) AS ultimo
FROM r GROUP BY 1 HAVING count(*) > 1
