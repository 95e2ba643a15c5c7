-- Exam rows packed into the silver groups.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO, {'TP_FAIXA_ETARIA': TP_FAIXA_ETARIA, 'TP_SEXO': TP_SEXO, 'TP_ESTADO_CIVIL': TP_ESTADO_CIVIL, 'TP_COR_RACA': TP_COR_RACA, 'TP_NACIONALIDADE': TP_NACIONALIDADE, 'TP_ST_CONCLUSAO': TP_ST_CONCLUSAO, 'TP_ANO_CONCLUIU': TP_ANO_CONCLUIU, 'TP_ESCOLA': TP_ESCOLA, 'TP_ENSINO': TP_ENSINO, 'IN_TREINEIRO': IN_TREINEIRO} AS PARTICIPANTE, {'NO_MUNICIPIO_ESC': NO_MUNICIPIO_ESC, 'SG_UF_ESC': SG_UF_ESC, 'TP_DEPENDENCIA_ADM_ESC': TP_DEPENDENCIA_ADM_ESC, 'TP_LOCALIZACAO_ESC': TP_LOCALIZACAO_ESC, 'TP_SIT_FUNC_ESC': TP_SIT_FUNC_ESC, 'TP_LINGUA': TP_LINGUA} AS ESCOLA, {'NO_MUNICIPIO_PROVA': NO_MUNICIPIO_PROVA, 'SG_UF_PROVA': SG_UF_PROVA} AS LOCAL_APLICACAO_PROVA, {'TP_PRESENCA_CN': TP_PRESENCA_CN, 'TP_PRESENCA_CH': TP_PRESENCA_CH, 'TP_PRESENCA_LC': TP_PRESENCA_LC, 'TP_PRESENCA_MT': TP_PRESENCA_MT} AS PRESENCA_PROVA, {'NU_NOTA_CN': NU_NOTA_CN, 'NU_NOTA_CH': NU_NOTA_CH, 'NU_NOTA_LC': NU_NOTA_LC, 'NU_NOTA_MT': NU_NOTA_MT} AS NOTA_PROVA, {'TP_STATUS_REDACAO': TP_STATUS_REDACAO, 'NU_NOTA_COMP1': NU_NOTA_COMP1, 'NU_NOTA_COMP2': NU_NOTA_COMP2, 'NU_NOTA_COMP3': NU_NOTA_COMP3, 'NU_NOTA_COMP4': NU_NOTA_COMP4, 'NU_NOTA_COMP5': NU_NOTA_COMP5, 'NU_NOTA_REDACAO': NU_NOTA_REDACAO} AS REDACAO, {'Q001': Q001, 'Q002': Q002, 'Q003': Q003, 'Q004': Q004, 'Q005': Q005, 'Q006': Q006, 'Q007': Q007, 'Q008': Q008, 'Q009': Q009, 'Q010': Q010, 'Q011': Q011, 'Q012': Q012, 'Q013': Q013, 'Q014': Q014, 'Q015': Q015, 'Q016': Q016, 'Q017': Q017, 'Q018': Q018, 'Q019': Q019, 'Q020': Q020, 'Q021': Q021, 'Q022': Q022, 'Q023': Q023, 'Q024': Q024, 'Q025': Q025, 'Q026': Q026, 'Q027': Q027} AS QUESTIONARIO_SOCIO_ECONOMICO FROM exam
