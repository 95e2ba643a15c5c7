-- The whole census typed by column prefix.
SELECT NU_ANO_CENSO, CO_REGIAO, CO_UF, CO_MUNICIPIO, NO_REGIAO, NO_UF, SG_UF, NO_MUNICIPIO, NO_MESORREGIAO, NO_MICRORREGIAO, TP_LOCALIZACAO, TP_LOCALIZACAO_DIFERENCIADA, DS_ENDERECO, NU_ENDERECO, DS_COMPLEMENTO, NO_BAIRRO, CO_CEP, CO_ENTIDADE, NO_ENTIDADE, TP_DEPENDENCIA, TP_CATEGORIA_ESCOLA_PRIVADA, TP_SITUACAO_FUNCIONAMENTO, CASE WHEN regexp_full_match(substr(DT_ANO_LETIVO_INICIO, 1, 9), '[0-9]{2}[A-Za-z]{3}[0-9]{4}') THEN CAST(try_strptime(substr(DT_ANO_LETIVO_INICIO, 1, 9), '%d%b%Y') AS DATE) END AS DT_ANO_LETIVO_INICIO, CASE WHEN regexp_full_match(substr(DT_ANO_LETIVO_TERMINO, 1, 9), '[0-9]{2}[A-Za-z]{3}[0-9]{4}') THEN CAST(try_strptime(substr(DT_ANO_LETIVO_TERMINO, 1, 9), '%d%b%Y') AS DATE) END AS DT_ANO_LETIVO_TERMINO, IN_VINCULO_SECRETARIA_EDUCACAO, IN_VINCULO_SEGURANCA_PUBLICA, IN_VINCULO_SECRETARIA_SAUDE, IN_VINCULO_OUTRO_ORGAO, IN_CONVENIADA_PP, TP_CONVENIO_PODER_PUBLICO, IN_MANT_ESCOLA_PRIVADA_EMP, IN_MANT_ESCOLA_PRIVADA_ONG, IN_MANT_ESCOLA_PRIVADA_OSCIP, IN_MANT_ESCOLA_PRIV_ONG_OSCIP, IN_MANT_ESCOLA_PRIVADA_SIND, IN_MANT_ESCOLA_PRIVADA_SIST_S, IN_MANT_ESCOLA_PRIVADA_S_FINS, NU_CNPJ_ESCOLA_PRIVADA, NU_CNPJ_MANTENEDORA, TP_REGULAMENTACAO, TP_RESPONSAVEL_REGULAMENTACAO, IN_LOCAL_FUNC_PREDIO_ESCOLAR, TP_OCUPACAO_PREDIO_ESCOLAR, IN_FINAL_SEMANA, NU_DDD, NU_TELEFONE, IN_LOCAL_FUNC_SALAS_EMPRESA, IN_LOCAL_FUNC_SOCIOEDUCATIVO, IN_LOCAL_FUNC_UNID_PRISIONAL, IN_LOCAL_FUNC_PRISIONAL_SOCIO, IN_LOCAL_FUNC_TEMPLO_IGREJA, IN_LOCAL_FUNC_CASA_PROFESSOR, IN_LOCAL_FUNC_GALPAO, TP_OCUPACAO_GALPAO, IN_LOCAL_FUNC_SALAS_OUTRA_ESC, IN_LOCAL_FUNC_OUTROS, IN_PREDIO_COMPARTILHADO, IN_AGUA_FILTRADA, IN_AGUA_POTAVEL, IN_AGUA_REDE_PUBLICA, IN_AGUA_POCO_ARTESIANO, IN_AGUA_CACIMBA, IN_AGUA_FONTE_RIO, IN_AGUA_INEXISTENTE, IN_ENERGIA_REDE_PUBLICA, IN_ENERGIA_GERADOR, IN_ENERGIA_GERADOR_FOSSIL, IN_ENERGIA_OUTROS, IN_ENERGIA_RENOVAVEL, IN_ENERGIA_INEXISTENTE, IN_ESGOTO_REDE_PUBLICA, IN_ESGOTO_FOSSA_SEPTICA, IN_ESGOTO_FOSSA_COMUM, IN_ESGOTO_FOSSA, IN_ESGOTO_INEXISTENTE, IN_LIXO_SERVICO_COLETA, IN_LIXO_QUEIMA, IN_LIXO_ENTERRA, IN_LIXO_DESTINO_FINAL_PUBLICO, IN_LIXO_DESCARTA_OUTRA_AREA, IN_LIXO_JOGA_OUTRA_AREA, IN_LIXO_OUTROS, IN_LIXO_RECICLA, IN_TRATAMENTO_LIXO_SEPARACAO, IN_TRATAMENTO_LIXO_REUTILIZA, IN_TRATAMENTO_LIXO_RECICLAGEM, IN_TRATAMENTO_LIXO_INEXISTENTE, IN_ALMOXARIFADO, IN_AREA_VERDE, IN_AUDITORIO, IN_BANHEIRO_FORA_PREDIO, IN_BANHEIRO_DENTRO_PREDIO, IN_BANHEIRO, IN_BANHEIRO_EI, IN_BANHEIRO_PNE, IN_BANHEIRO_FUNCIONARIOS, IN_BANHEIRO_CHUVEIRO, IN_BERCARIO, IN_BIBLIOTECA, IN_BIBLIOTECA_SALA_LEITURA, IN_COZINHA, IN_DESPENSA, IN_DORMITORIO_ALUNO, IN_DORMITORIO_PROFESSOR, IN_LABORATORIO_CIENCIAS, IN_LABORATORIO_INFORMATICA, IN_PATIO_COBERTO, IN_PATIO_DESCOBERTO, IN_PARQUE_INFANTIL, IN_PISCINA, IN_QUADRA_ESPORTES, IN_QUADRA_ESPORTES_COBERTA, IN_QUADRA_ESPORTES_DESCOBERTA, IN_REFEITORIO, IN_SALA_ATELIE_ARTES, IN_SALA_MUSICA_CORAL, IN_SALA_ESTUDIO_DANCA, IN_SALA_MULTIUSO, IN_SALA_DIRETORIA, IN_SALA_LEITURA, IN_SALA_PROFESSOR, IN_SALA_REPOUSO_ALUNO, IN_SECRETARIA, IN_SALA_ATENDIMENTO_ESPECIAL, IN_TERREIRAO, IN_VIVEIRO, IN_DEPENDENCIAS_PNE, IN_LAVANDERIA, IN_DEPENDENCIAS_OUTRAS, CASE WHEN regexp_full_match(QT_SALAS_EXISTENTES, '[0-9]+') THEN TRY_CAST(QT_SALAS_EXISTENTES AS INTEGER) END AS QT_SALAS_EXISTENTES, CASE WHEN regexp_full_match(QT_SALAS_UTILIZADAS_DENTRO, '[0-9]+') THEN TRY_CAST(QT_SALAS_UTILIZADAS_DENTRO AS INTEGER) END AS QT_SALAS_UTILIZADAS_DENTRO, CASE WHEN regexp_full_match(QT_SALAS_UTILIZADAS_FORA, '[0-9]+') THEN TRY_CAST(QT_SALAS_UTILIZADAS_FORA AS INTEGER) END AS QT_SALAS_UTILIZADAS_FORA, CASE WHEN regexp_full_match(QT_SALAS_UTILIZADAS, '[0-9]+') THEN TRY_CAST(QT_SALAS_UTILIZADAS AS INTEGER) END AS QT_SALAS_UTILIZADAS, CASE WHEN regexp_full_match(QT_SALAS_UTILIZA_CLIMATIZADAS, '[0-9]+') THEN TRY_CAST(QT_SALAS_UTILIZA_CLIMATIZADAS AS INTEGER) END AS QT_SALAS_UTILIZA_CLIMATIZADAS, CASE WHEN regexp_full_match(QT_SALAS_UTILIZADAS_ACESSIVEIS, '[0-9]+') THEN TRY_CAST(QT_SALAS_UTILIZADAS_ACESSIVEIS AS INTEGER) END AS QT_SALAS_UTILIZADAS_ACESSIVEIS, IN_ESPACO_ATIVIDADE, IN_ESPACO_EQUIPAMENTO, IN_ACESSIBILIDADE_CORRIMAO, IN_ACESSIBILIDADE_ELEVADOR, IN_ACESSIBILIDADE_PISOS_TATEIS, IN_ACESSIBILIDADE_VAO_LIVRE, IN_ACESSIBILIDADE_RAMPAS, IN_ACESSIBILIDADE_SINAL_SONORO, IN_ACESSIBILIDADE_SINAL_TATIL, IN_ACESSIBILIDADE_SINAL_VISUAL, IN_ACESSIBILIDADE_INEXISTENTE, IN_EQUIP_PARABOLICA, IN_COMPUTADOR, IN_EQUIP_COPIADORA, IN_EQUIP_IMPRESSORA, IN_EQUIP_IMPRESSORA_MULT, IN_EQUIP_SCANNER, IN_EQUIP_NENHUM, IN_EQUIP_DVD, CASE WHEN regexp_full_match(QT_EQUIP_DVD, '[0-9]+') THEN TRY_CAST(QT_EQUIP_DVD AS INTEGER) END AS QT_EQUIP_DVD, IN_EQUIP_SOM, CASE WHEN regexp_full_match(QT_EQUIP_SOM, '[0-9]+') THEN TRY_CAST(QT_EQUIP_SOM AS INTEGER) END AS QT_EQUIP_SOM, IN_EQUIP_TV, CASE WHEN regexp_full_match(QT_EQUIP_TV, '[0-9]+') THEN TRY_CAST(QT_EQUIP_TV AS INTEGER) END AS QT_EQUIP_TV, IN_EQUIP_LOUSA_DIGITAL, CASE WHEN regexp_full_match(QT_EQUIP_LOUSA_DIGITAL, '[0-9]+') THEN TRY_CAST(QT_EQUIP_LOUSA_DIGITAL AS INTEGER) END AS QT_EQUIP_LOUSA_DIGITAL, IN_EQUIP_MULTIMIDIA, CASE WHEN regexp_full_match(QT_EQUIP_MULTIMIDIA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_MULTIMIDIA AS INTEGER) END AS QT_EQUIP_MULTIMIDIA, IN_EQUIP_VIDEOCASSETE, IN_EQUIP_RETROPROJETOR, IN_EQUIP_FAX, IN_EQUIP_FOTO, CASE WHEN regexp_full_match(QT_EQUIP_VIDEOCASSETE, '[0-9]+') THEN TRY_CAST(QT_EQUIP_VIDEOCASSETE AS INTEGER) END AS QT_EQUIP_VIDEOCASSETE, CASE WHEN regexp_full_match(QT_EQUIP_PARABOLICA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_PARABOLICA AS INTEGER) END AS QT_EQUIP_PARABOLICA, CASE WHEN regexp_full_match(QT_EQUIP_COPIADORA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_COPIADORA AS INTEGER) END AS QT_EQUIP_COPIADORA, CASE WHEN regexp_full_match(QT_EQUIP_RETROPROJETOR, '[0-9]+') THEN TRY_CAST(QT_EQUIP_RETROPROJETOR AS INTEGER) END AS QT_EQUIP_RETROPROJETOR, CASE WHEN regexp_full_match(QT_EQUIP_IMPRESSORA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_IMPRESSORA AS INTEGER) END AS QT_EQUIP_IMPRESSORA, CASE WHEN regexp_full_match(QT_EQUIP_IMPRESSORA_MULT, '[0-9]+') THEN TRY_CAST(QT_EQUIP_IMPRESSORA_MULT AS INTEGER) END AS QT_EQUIP_IMPRESSORA_MULT, CASE WHEN regexp_full_match(QT_EQUIP_FAX, '[0-9]+') THEN TRY_CAST(QT_EQUIP_FAX AS INTEGER) END AS QT_EQUIP_FAX, CASE WHEN regexp_full_match(QT_EQUIP_FOTO, '[0-9]+') THEN TRY_CAST(QT_EQUIP_FOTO AS INTEGER) END AS QT_EQUIP_FOTO, CASE WHEN regexp_full_match(QT_COMP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_ALUNO AS INTEGER) END AS QT_COMP_ALUNO, IN_DESKTOP_ALUNO, CASE WHEN regexp_full_match(QT_DESKTOP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_DESKTOP_ALUNO AS INTEGER) END AS QT_DESKTOP_ALUNO, IN_COMP_PORTATIL_ALUNO, CASE WHEN regexp_full_match(QT_COMP_PORTATIL_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_PORTATIL_ALUNO AS INTEGER) END AS QT_COMP_PORTATIL_ALUNO, IN_TABLET_ALUNO, CASE WHEN regexp_full_match(QT_TABLET_ALUNO, '[0-9]+') THEN TRY_CAST(QT_TABLET_ALUNO AS INTEGER) END AS QT_TABLET_ALUNO, CASE WHEN regexp_full_match(QT_COMPUTADOR, '[0-9]+') THEN TRY_CAST(QT_COMPUTADOR AS INTEGER) END AS QT_COMPUTADOR, CASE WHEN regexp_full_match(QT_COMP_ADMINISTRATIVO, '[0-9]+') THEN TRY_CAST(QT_COMP_ADMINISTRATIVO AS INTEGER) END AS QT_COMP_ADMINISTRATIVO, IN_ACESSO_INTERNET_COMPUTADOR, IN_ACES_INTERNET_DISP_PESSOAIS, TP_REDE_LOCAL, IN_BANDA_LARGA, IN_INTERNET, IN_INTERNET_ALUNOS, IN_INTERNET_ADMINISTRATIVO, IN_INTERNET_APRENDIZAGEM, IN_INTERNET_COMUNIDADE, IN_REDES_SOCIAIS, CASE WHEN regexp_full_match(QT_FUNCIONARIOS, '[0-9]+') THEN TRY_CAST(QT_FUNCIONARIOS AS INTEGER) END AS QT_FUNCIONARIOS, IN_PROF_ADMINISTRATIVOS, CASE WHEN regexp_full_match(QT_PROF_ADMINISTRATIVOS, '[0-9]+') THEN TRY_CAST(QT_PROF_ADMINISTRATIVOS AS INTEGER) END AS QT_PROF_ADMINISTRATIVOS, IN_PROF_SERVICOS_GERAIS, CASE WHEN regexp_full_match(QT_PROF_SERVICOS_GERAIS, '[0-9]+') THEN TRY_CAST(QT_PROF_SERVICOS_GERAIS AS INTEGER) END AS QT_PROF_SERVICOS_GERAIS, IN_PROF_BIBLIOTECARIO, CASE WHEN regexp_full_match(QT_PROF_BIBLIOTECARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_BIBLIOTECARIO AS INTEGER) END AS QT_PROF_BIBLIOTECARIO, IN_PROF_SAUDE, CASE WHEN regexp_full_match(QT_PROF_SAUDE, '[0-9]+') THEN TRY_CAST(QT_PROF_SAUDE AS INTEGER) END AS QT_PROF_SAUDE, IN_PROF_COORDENADOR, CASE WHEN regexp_full_match(QT_PROF_COORDENADOR, '[0-9]+') THEN TRY_CAST(QT_PROF_COORDENADOR AS INTEGER) END AS QT_PROF_COORDENADOR, IN_PROF_FONAUDIOLOGO, CASE WHEN regexp_full_match(QT_PROF_FONAUDIOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_FONAUDIOLOGO AS INTEGER) END AS QT_PROF_FONAUDIOLOGO, IN_PROF_NUTRICIONISTA, CASE WHEN regexp_full_match(QT_PROF_NUTRICIONISTA, '[0-9]+') THEN TRY_CAST(QT_PROF_NUTRICIONISTA AS INTEGER) END AS QT_PROF_NUTRICIONISTA, IN_PROF_PSICOLOGO, CASE WHEN regexp_full_match(QT_PROF_PSICOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_PSICOLOGO AS INTEGER) END AS QT_PROF_PSICOLOGO, IN_PROF_ALIMENTACAO, CASE WHEN regexp_full_match(QT_PROF_ALIMENTACAO, '[0-9]+') THEN TRY_CAST(QT_PROF_ALIMENTACAO AS INTEGER) END AS QT_PROF_ALIMENTACAO, IN_PROF_PEDAGOGIA, CASE WHEN regexp_full_match(QT_PROF_PEDAGOGIA, '[0-9]+') THEN TRY_CAST(QT_PROF_PEDAGOGIA AS INTEGER) END AS QT_PROF_PEDAGOGIA, IN_PROF_SECRETARIO, CASE WHEN regexp_full_match(QT_PROF_SECRETARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_SECRETARIO AS INTEGER) END AS QT_PROF_SECRETARIO, IN_PROF_SEGURANCA, CASE WHEN regexp_full_match(QT_PROF_SEGURANCA, '[0-9]+') THEN TRY_CAST(QT_PROF_SEGURANCA AS INTEGER) END AS QT_PROF_SEGURANCA, IN_PROF_MONITORES, CASE WHEN regexp_full_match(QT_PROF_MONITORES, '[0-9]+') THEN TRY_CAST(QT_PROF_MONITORES AS INTEGER) END AS QT_PROF_MONITORES, IN_PROF_GESTAO, CASE WHEN regexp_full_match(QT_PROF_GESTAO, '[0-9]+') THEN TRY_CAST(QT_PROF_GESTAO AS INTEGER) END AS QT_PROF_GESTAO, IN_PROF_ASSIST_SOCIAL, CASE WHEN regexp_full_match(QT_PROF_ASSIST_SOCIAL, '[0-9]+') THEN TRY_CAST(QT_PROF_ASSIST_SOCIAL AS INTEGER) END AS QT_PROF_ASSIST_SOCIAL, IN_ALIMENTACAO, IN_SERIE_ANO, IN_PERIODOS_SEMESTRAIS, IN_FUNDAMENTAL_CICLOS, IN_GRUPOS_NAO_SERIADOS, IN_MODULOS, IN_FORMACAO_ALTERNANCIA, IN_MATERIAL_PED_MULTIMIDIA, IN_MATERIAL_PED_INFANTIL, IN_MATERIAL_PED_CIENTIFICO, IN_MATERIAL_PED_DIFUSAO, IN_MATERIAL_PED_MUSICAL, IN_MATERIAL_PED_JOGOS, IN_MATERIAL_PED_ARTISTICAS, IN_MATERIAL_PED_DESPORTIVA, IN_MATERIAL_PED_INDIGENA, IN_MATERIAL_PED_ETNICO, IN_MATERIAL_PED_CAMPO, IN_MATERIAL_PED_NENHUM, IN_MATERIAL_ESP_QUILOMBOLA, IN_MATERIAL_ESP_INDIGENA, IN_MATERIAL_ESP_NAO_UTILIZA, IN_EDUCACAO_INDIGENA, TP_INDIGENA_LINGUA, CO_LINGUA_INDIGENA_1, CO_LINGUA_INDIGENA_2, CO_LINGUA_INDIGENA_3, IN_BRASIL_ALFABETIZADO, IN_EXAME_SELECAO, IN_BAS, IN_INF, IN_INF_CRE, IN_INF_PRE, IN_FUND, IN_FUND_AI, IN_FUND_AF, IN_MED, IN_PROF, IN_PROF_TEC, IN_EJA, IN_EJA_FUND, IN_EJA_MED, IN_ESP, IN_ESP_CC, IN_ESP_CE, IN_RESERVA_PPI, IN_RESERVA_RENDA, IN_RESERVA_PUBLICA, IN_RESERVA_PCD, IN_RESERVA_OUTROS, IN_RESERVA_NENHUMA, IN_ORGAO_ASS_PAIS, IN_ORGAO_ASS_PAIS_MESTRES, IN_ORGAO_CONSELHO_ESCOLAR, IN_ORGAO_GREMIO_ESTUDANTIL, IN_ORGAO_OUTROS, IN_ORGAO_NENHUM, TP_PROPOSTA_PEDAGOGICA, TP_AEE, TP_ATIVIDADE_COMPLEMENTAR, IN_MEDIACAO_PRESENCIAL, IN_MEDIACAO_SEMIPRESENCIAL, IN_MEDIACAO_EAD, IN_REGULAR, IN_DIURNO, IN_NOTURNO, IN_EAD, CASE WHEN regexp_full_match(QT_MAT_BAS, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS AS INTEGER) END AS QT_MAT_BAS, CASE WHEN regexp_full_match(QT_MAT_INF, '[0-9]+') THEN TRY_CAST(QT_MAT_INF AS INTEGER) END AS QT_MAT_INF, CASE WHEN regexp_full_match(QT_MAT_INF_CRE, '[0-9]+') THEN TRY_CAST(QT_MAT_INF_CRE AS INTEGER) END AS QT_MAT_INF_CRE, CASE WHEN regexp_full_match(QT_MAT_INF_PRE, '[0-9]+') THEN TRY_CAST(QT_MAT_INF_PRE AS INTEGER) END AS QT_MAT_INF_PRE, CASE WHEN regexp_full_match(QT_MAT_FUND, '[0-9]+') THEN TRY_CAST(QT_MAT_FUND AS INTEGER) END AS QT_MAT_FUND, CASE WHEN regexp_full_match(QT_MAT_FUND_AI, '[0-9]+') THEN TRY_CAST(QT_MAT_FUND_AI AS INTEGER) END AS QT_MAT_FUND_AI, CASE WHEN regexp_full_match(QT_MAT_FUND_AF, '[0-9]+') THEN TRY_CAST(QT_MAT_FUND_AF AS INTEGER) END AS QT_MAT_FUND_AF, CASE WHEN regexp_full_match(QT_MAT_MED, '[0-9]+') THEN TRY_CAST(QT_MAT_MED AS INTEGER) END AS QT_MAT_MED, CASE WHEN regexp_full_match(QT_MAT_PROF, '[0-9]+') THEN TRY_CAST(QT_MAT_PROF AS INTEGER) END AS QT_MAT_PROF, CASE WHEN regexp_full_match(QT_MAT_PROF_TEC, '[0-9]+') THEN TRY_CAST(QT_MAT_PROF_TEC AS INTEGER) END AS QT_MAT_PROF_TEC, CASE WHEN regexp_full_match(QT_MAT_EJA, '[0-9]+') THEN TRY_CAST(QT_MAT_EJA AS INTEGER) END AS QT_MAT_EJA, CASE WHEN regexp_full_match(QT_MAT_EJA_FUND, '[0-9]+') THEN TRY_CAST(QT_MAT_EJA_FUND AS INTEGER) END AS QT_MAT_EJA_FUND, CASE WHEN regexp_full_match(QT_MAT_EJA_MED, '[0-9]+') THEN TRY_CAST(QT_MAT_EJA_MED AS INTEGER) END AS QT_MAT_EJA_MED, CASE WHEN regexp_full_match(QT_MAT_ESP, '[0-9]+') THEN TRY_CAST(QT_MAT_ESP AS INTEGER) END AS QT_MAT_ESP, CASE WHEN regexp_full_match(QT_MAT_ESP_CC, '[0-9]+') THEN TRY_CAST(QT_MAT_ESP_CC AS INTEGER) END AS QT_MAT_ESP_CC, CASE WHEN regexp_full_match(QT_MAT_ESP_CE, '[0-9]+') THEN TRY_CAST(QT_MAT_ESP_CE AS INTEGER) END AS QT_MAT_ESP_CE, CASE WHEN regexp_full_match(QT_MAT_BAS_FEM, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_FEM AS INTEGER) END AS QT_MAT_BAS_FEM, CASE WHEN regexp_full_match(QT_MAT_BAS_MASC, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_MASC AS INTEGER) END AS QT_MAT_BAS_MASC, CASE WHEN regexp_full_match(QT_MAT_BAS_ND, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_ND AS INTEGER) END AS QT_MAT_BAS_ND, CASE WHEN regexp_full_match(QT_MAT_BAS_BRANCA, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_BRANCA AS INTEGER) END AS QT_MAT_BAS_BRANCA, CASE WHEN regexp_full_match(QT_MAT_BAS_PRETA, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_PRETA AS INTEGER) END AS QT_MAT_BAS_PRETA, CASE WHEN regexp_full_match(QT_MAT_BAS_PARDA, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_PARDA AS INTEGER) END AS QT_MAT_BAS_PARDA, CASE WHEN regexp_full_match(QT_MAT_BAS_AMARELA, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_AMARELA AS INTEGER) END AS QT_MAT_BAS_AMARELA, CASE WHEN regexp_full_match(QT_MAT_BAS_INDIGENA, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_INDIGENA AS INTEGER) END AS QT_MAT_BAS_INDIGENA, CASE WHEN regexp_full_match(QT_MAT_BAS_0_3, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_0_3 AS INTEGER) END AS QT_MAT_BAS_0_3, CASE WHEN regexp_full_match(QT_MAT_BAS_4_5, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_4_5 AS INTEGER) END AS QT_MAT_BAS_4_5, CASE WHEN regexp_full_match(QT_MAT_BAS_6_10, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_6_10 AS INTEGER) END AS QT_MAT_BAS_6_10, CASE WHEN regexp_full_match(QT_MAT_BAS_11_14, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_11_14 AS INTEGER) END AS QT_MAT_BAS_11_14, CASE WHEN regexp_full_match(QT_MAT_BAS_15_17, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_15_17 AS INTEGER) END AS QT_MAT_BAS_15_17, CASE WHEN regexp_full_match(QT_MAT_BAS_18_MAIS, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_18_MAIS AS INTEGER) END AS QT_MAT_BAS_18_MAIS, CASE WHEN regexp_full_match(QT_MAT_BAS_D, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_D AS INTEGER) END AS QT_MAT_BAS_D, CASE WHEN regexp_full_match(QT_MAT_BAS_N, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_N AS INTEGER) END AS QT_MAT_BAS_N, CASE WHEN regexp_full_match(QT_MAT_BAS_EAD, '[0-9]+') THEN TRY_CAST(QT_MAT_BAS_EAD AS INTEGER) END AS QT_MAT_BAS_EAD, CASE WHEN regexp_full_match(QT_MAT_INF_INT, '[0-9]+') THEN TRY_CAST(QT_MAT_INF_INT AS INTEGER) END AS QT_MAT_INF_INT, CASE WHEN regexp_full_match(QT_MAT_INF_CRE_INT, '[0-9]+') THEN TRY_CAST(QT_MAT_INF_CRE_INT AS INTEGER) END AS QT_MAT_INF_CRE_INT, CASE WHEN regexp_full_match(QT_MAT_INF_PRE_INT, '[0-9]+') THEN TRY_CAST(QT_MAT_INF_PRE_INT AS INTEGER) END AS QT_MAT_INF_PRE_INT, CASE WHEN regexp_full_match(QT_MAT_FUND_INT, '[0-9]+') THEN TRY_CAST(QT_MAT_FUND_INT AS INTEGER) END AS QT_MAT_FUND_INT, CASE WHEN regexp_full_match(QT_MAT_FUND_AI_INT, '[0-9]+') THEN TRY_CAST(QT_MAT_FUND_AI_INT AS INTEGER) END AS QT_MAT_FUND_AI_INT, CASE WHEN regexp_full_match(QT_MAT_FUND_AF_INT, '[0-9]+') THEN TRY_CAST(QT_MAT_FUND_AF_INT AS INTEGER) END AS QT_MAT_FUND_AF_INT, CASE WHEN regexp_full_match(QT_MAT_MED_INT, '[0-9]+') THEN TRY_CAST(QT_MAT_MED_INT AS INTEGER) END AS QT_MAT_MED_INT, CASE WHEN regexp_full_match(QT_DOC_BAS, '[0-9]+') THEN TRY_CAST(QT_DOC_BAS AS INTEGER) END AS QT_DOC_BAS, CASE WHEN regexp_full_match(QT_DOC_INF, '[0-9]+') THEN TRY_CAST(QT_DOC_INF AS INTEGER) END AS QT_DOC_INF, CASE WHEN regexp_full_match(QT_DOC_INF_CRE, '[0-9]+') THEN TRY_CAST(QT_DOC_INF_CRE AS INTEGER) END AS QT_DOC_INF_CRE, CASE WHEN regexp_full_match(QT_DOC_INF_PRE, '[0-9]+') THEN TRY_CAST(QT_DOC_INF_PRE AS INTEGER) END AS QT_DOC_INF_PRE, CASE WHEN regexp_full_match(QT_DOC_FUND, '[0-9]+') THEN TRY_CAST(QT_DOC_FUND AS INTEGER) END AS QT_DOC_FUND, CASE WHEN regexp_full_match(QT_DOC_FUND_AI, '[0-9]+') THEN TRY_CAST(QT_DOC_FUND_AI AS INTEGER) END AS QT_DOC_FUND_AI, CASE WHEN regexp_full_match(QT_DOC_FUND_AF, '[0-9]+') THEN TRY_CAST(QT_DOC_FUND_AF AS INTEGER) END AS QT_DOC_FUND_AF, CASE WHEN regexp_full_match(QT_DOC_MED, '[0-9]+') THEN TRY_CAST(QT_DOC_MED AS INTEGER) END AS QT_DOC_MED, CASE WHEN regexp_full_match(QT_DOC_PROF, '[0-9]+') THEN TRY_CAST(QT_DOC_PROF AS INTEGER) END AS QT_DOC_PROF, CASE WHEN regexp_full_match(QT_DOC_PROF_TEC, '[0-9]+') THEN TRY_CAST(QT_DOC_PROF_TEC AS INTEGER) END AS QT_DOC_PROF_TEC, CASE WHEN regexp_full_match(QT_DOC_EJA, '[0-9]+') THEN TRY_CAST(QT_DOC_EJA AS INTEGER) END AS QT_DOC_EJA, CASE WHEN regexp_full_match(QT_DOC_EJA_FUND, '[0-9]+') THEN TRY_CAST(QT_DOC_EJA_FUND AS INTEGER) END AS QT_DOC_EJA_FUND, CASE WHEN regexp_full_match(QT_DOC_EJA_MED, '[0-9]+') THEN TRY_CAST(QT_DOC_EJA_MED AS INTEGER) END AS QT_DOC_EJA_MED, CASE WHEN regexp_full_match(QT_DOC_ESP, '[0-9]+') THEN TRY_CAST(QT_DOC_ESP AS INTEGER) END AS QT_DOC_ESP, CASE WHEN regexp_full_match(QT_DOC_ESP_CC, '[0-9]+') THEN TRY_CAST(QT_DOC_ESP_CC AS INTEGER) END AS QT_DOC_ESP_CC, CASE WHEN regexp_full_match(QT_DOC_ESP_CE, '[0-9]+') THEN TRY_CAST(QT_DOC_ESP_CE AS INTEGER) END AS QT_DOC_ESP_CE, CASE WHEN regexp_full_match(QT_TUR_BAS, '[0-9]+') THEN TRY_CAST(QT_TUR_BAS AS INTEGER) END AS QT_TUR_BAS, CASE WHEN regexp_full_match(QT_TUR_INF, '[0-9]+') THEN TRY_CAST(QT_TUR_INF AS INTEGER) END AS QT_TUR_INF, CASE WHEN regexp_full_match(QT_TUR_INF_CRE, '[0-9]+') THEN TRY_CAST(QT_TUR_INF_CRE AS INTEGER) END AS QT_TUR_INF_CRE, CASE WHEN regexp_full_match(QT_TUR_INF_PRE, '[0-9]+') THEN TRY_CAST(QT_TUR_INF_PRE AS INTEGER) END AS QT_TUR_INF_PRE, CASE WHEN regexp_full_match(QT_TUR_FUND, '[0-9]+') THEN TRY_CAST(QT_TUR_FUND AS INTEGER) END AS QT_TUR_FUND, CASE WHEN regexp_full_match(QT_TUR_FUND_AI, '[0-9]+') THEN TRY_CAST(QT_TUR_FUND_AI AS INTEGER) END AS QT_TUR_FUND_AI, CASE WHEN regexp_full_match(QT_TUR_FUND_AF, '[0-9]+') THEN TRY_CAST(QT_TUR_FUND_AF AS INTEGER) END AS QT_TUR_FUND_AF, CASE WHEN regexp_full_match(QT_TUR_MED, '[0-9]+') THEN TRY_CAST(QT_TUR_MED AS INTEGER) END AS QT_TUR_MED, CASE WHEN regexp_full_match(QT_TUR_PROF, '[0-9]+') THEN TRY_CAST(QT_TUR_PROF AS INTEGER) END AS QT_TUR_PROF, CASE WHEN regexp_full_match(QT_TUR_PROF_TEC, '[0-9]+') THEN TRY_CAST(QT_TUR_PROF_TEC AS INTEGER) END AS QT_TUR_PROF_TEC, CASE WHEN regexp_full_match(QT_TUR_EJA, '[0-9]+') THEN TRY_CAST(QT_TUR_EJA AS INTEGER) END AS QT_TUR_EJA, CASE WHEN regexp_full_match(QT_TUR_EJA_FUND, '[0-9]+') THEN TRY_CAST(QT_TUR_EJA_FUND AS INTEGER) END AS QT_TUR_EJA_FUND, CASE WHEN regexp_full_match(QT_TUR_EJA_MED, '[0-9]+') THEN TRY_CAST(QT_TUR_EJA_MED AS INTEGER) END AS QT_TUR_EJA_MED, CASE WHEN regexp_full_match(QT_TUR_ESP, '[0-9]+') THEN TRY_CAST(QT_TUR_ESP AS INTEGER) END AS QT_TUR_ESP, CASE WHEN regexp_full_match(QT_TUR_ESP_CC, '[0-9]+') THEN TRY_CAST(QT_TUR_ESP_CC AS INTEGER) END AS QT_TUR_ESP_CC, CASE WHEN regexp_full_match(QT_TUR_ESP_CE, '[0-9]+') THEN TRY_CAST(QT_TUR_ESP_CE AS INTEGER) END AS QT_TUR_ESP_CE, SOURCE_FILE FROM school_census
