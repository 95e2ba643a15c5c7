-- Yes answers among the infrastructure flags per school.
SELECT NU_ANO_CENSO, CO_ENTIDADE, CASE WHEN IN_ALMOXARIFADO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_AREA_VERDE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_AUDITORIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_FORA_PREDIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_DENTRO_PREDIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_EI = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_PNE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_FUNCIONARIOS = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_CHUVEIRO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BERCARIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BIBLIOTECA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BIBLIOTECA_SALA_LEITURA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_COZINHA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DESPENSA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DORMITORIO_ALUNO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DORMITORIO_PROFESSOR = '1' THEN 1 ELSE 0 END + CASE WHEN IN_LABORATORIO_CIENCIAS = '1' THEN 1 ELSE 0 END + CASE WHEN IN_LABORATORIO_INFORMATICA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PATIO_COBERTO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PATIO_DESCOBERTO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PARQUE_INFANTIL = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PISCINA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_QUADRA_ESPORTES = '1' THEN 1 ELSE 0 END + CASE WHEN IN_QUADRA_ESPORTES_COBERTA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_QUADRA_ESPORTES_DESCOBERTA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_REFEITORIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_ATELIE_ARTES = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_MUSICA_CORAL = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_ESTUDIO_DANCA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_MULTIUSO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_DIRETORIA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_LEITURA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_PROFESSOR = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_REPOUSO_ALUNO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SECRETARIA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_ATENDIMENTO_ESPECIAL = '1' THEN 1 ELSE 0 END + CASE WHEN IN_TERREIRAO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_VIVEIRO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DEPENDENCIAS_PNE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_LAVANDERIA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DEPENDENCIAS_OUTRAS = '1' THEN 1 ELSE 0 END + CASE WHEN IN_ESPACO_ATIVIDADE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_ESPACO_EQUIPAMENTO = '1' THEN 1 ELSE 0 END AS QT_INFRAESTRUTURA FROM school_census
