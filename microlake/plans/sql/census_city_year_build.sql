-- City-year census measures keyed by the conformed hash.
WITH census_city AS (
    WITH t AS (SELECT * REPLACE (CASE WHEN regexp_full_match(QT_EQUIP_DVD, '[0-9]+') THEN TRY_CAST(QT_EQUIP_DVD AS INTEGER) END AS QT_EQUIP_DVD, CASE WHEN regexp_full_match(QT_EQUIP_SOM, '[0-9]+') THEN TRY_CAST(QT_EQUIP_SOM AS INTEGER) END AS QT_EQUIP_SOM, CASE WHEN regexp_full_match(QT_EQUIP_TV, '[0-9]+') THEN TRY_CAST(QT_EQUIP_TV AS INTEGER) END AS QT_EQUIP_TV, CASE WHEN regexp_full_match(QT_EQUIP_LOUSA_DIGITAL, '[0-9]+') THEN TRY_CAST(QT_EQUIP_LOUSA_DIGITAL AS INTEGER) END AS QT_EQUIP_LOUSA_DIGITAL, CASE WHEN regexp_full_match(QT_EQUIP_MULTIMIDIA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_MULTIMIDIA AS INTEGER) END AS QT_EQUIP_MULTIMIDIA, CASE WHEN regexp_full_match(QT_EQUIP_VIDEOCASSETE, '[0-9]+') THEN TRY_CAST(QT_EQUIP_VIDEOCASSETE AS INTEGER) END AS QT_EQUIP_VIDEOCASSETE, CASE WHEN regexp_full_match(QT_EQUIP_PARABOLICA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_PARABOLICA AS INTEGER) END AS QT_EQUIP_PARABOLICA, CASE WHEN regexp_full_match(QT_EQUIP_COPIADORA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_COPIADORA AS INTEGER) END AS QT_EQUIP_COPIADORA, CASE WHEN regexp_full_match(QT_EQUIP_RETROPROJETOR, '[0-9]+') THEN TRY_CAST(QT_EQUIP_RETROPROJETOR AS INTEGER) END AS QT_EQUIP_RETROPROJETOR, CASE WHEN regexp_full_match(QT_EQUIP_IMPRESSORA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_IMPRESSORA AS INTEGER) END AS QT_EQUIP_IMPRESSORA, CASE WHEN regexp_full_match(QT_EQUIP_IMPRESSORA_MULT, '[0-9]+') THEN TRY_CAST(QT_EQUIP_IMPRESSORA_MULT AS INTEGER) END AS QT_EQUIP_IMPRESSORA_MULT, CASE WHEN regexp_full_match(QT_EQUIP_FAX, '[0-9]+') THEN TRY_CAST(QT_EQUIP_FAX AS INTEGER) END AS QT_EQUIP_FAX, CASE WHEN regexp_full_match(QT_EQUIP_FOTO, '[0-9]+') THEN TRY_CAST(QT_EQUIP_FOTO AS INTEGER) END AS QT_EQUIP_FOTO, CASE WHEN regexp_full_match(QT_COMP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_ALUNO AS INTEGER) END AS QT_COMP_ALUNO, CASE WHEN regexp_full_match(QT_DESKTOP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_DESKTOP_ALUNO AS INTEGER) END AS QT_DESKTOP_ALUNO, CASE WHEN regexp_full_match(QT_COMP_PORTATIL_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_PORTATIL_ALUNO AS INTEGER) END AS QT_COMP_PORTATIL_ALUNO, CASE WHEN regexp_full_match(QT_TABLET_ALUNO, '[0-9]+') THEN TRY_CAST(QT_TABLET_ALUNO AS INTEGER) END AS QT_TABLET_ALUNO, CASE WHEN regexp_full_match(QT_COMPUTADOR, '[0-9]+') THEN TRY_CAST(QT_COMPUTADOR AS INTEGER) END AS QT_COMPUTADOR, CASE WHEN regexp_full_match(QT_COMP_ADMINISTRATIVO, '[0-9]+') THEN TRY_CAST(QT_COMP_ADMINISTRATIVO AS INTEGER) END AS QT_COMP_ADMINISTRATIVO), upper(replace(strip_accents(NO_MUNICIPIO), 'ß', 'ss')) AS FOLDED FROM school_census),
    c AS (SELECT NU_ANO_CENSO , max(QT_EQUIP_DVD) FILTER (WHERE QT_EQUIP_DVD <> 88888) + 1 AS QT_EQUIP_DVD, max(QT_EQUIP_SOM) FILTER (WHERE QT_EQUIP_SOM <> 88888) + 1 AS QT_EQUIP_SOM, max(QT_EQUIP_TV) FILTER (WHERE QT_EQUIP_TV <> 88888) + 1 AS QT_EQUIP_TV, max(QT_EQUIP_LOUSA_DIGITAL) FILTER (WHERE QT_EQUIP_LOUSA_DIGITAL <> 88888) + 1 AS QT_EQUIP_LOUSA_DIGITAL, max(QT_EQUIP_MULTIMIDIA) FILTER (WHERE QT_EQUIP_MULTIMIDIA <> 88888) + 1 AS QT_EQUIP_MULTIMIDIA, max(QT_DESKTOP_ALUNO) FILTER (WHERE QT_DESKTOP_ALUNO <> 88888) + 1 AS QT_DESKTOP_ALUNO, max(QT_COMP_PORTATIL_ALUNO) FILTER (WHERE QT_COMP_PORTATIL_ALUNO <> 88888) + 1 AS QT_COMP_PORTATIL_ALUNO, max(QT_TABLET_ALUNO) FILTER (WHERE QT_TABLET_ALUNO <> 88888) + 1 AS QT_TABLET_ALUNO FROM t GROUP BY 1),
    s AS (
        SELECT sha256(t.NU_ANO_CENSO || coalesce(t.FOLDED, '') || coalesce(t.SG_UF, '') || 'wU0bRB') AS ID_CIDADE_ANO,
               CASE WHEN IN_DIURNO = '1' THEN 1 ELSE 0 END AS QT_DIURNO, CASE WHEN IN_NOTURNO = '1' THEN 1 ELSE 0 END AS QT_NOTURNO,
               CASE WHEN IN_EAD = '1' THEN 1 ELSE 0 END AS QT_EAD, CASE WHEN IN_ALIMENTACAO = '1' THEN 1 ELSE 0 END AS QT_ALIMENTACAO,
               (CASE WHEN IN_INTERNET_ALUNOS = '1' THEN 1 ELSE 0 END + CASE WHEN IN_INTERNET_ADMINISTRATIVO = '1' THEN 1 ELSE 0 END
                + CASE WHEN IN_INTERNET_APRENDIZAGEM = '1' THEN 1 ELSE 0 END + CASE WHEN IN_INTERNET_COMUNIDADE = '1' THEN 1 ELSE 0 END) AS QT_INTERNET,
               (0  + coalesce(CASE WHEN t.QT_EQUIP_DVD = 88888 THEN c.QT_EQUIP_DVD ELSE t.QT_EQUIP_DVD END, 0) + coalesce(CASE WHEN t.QT_EQUIP_SOM = 88888 THEN c.QT_EQUIP_SOM ELSE t.QT_EQUIP_SOM END, 0) + coalesce(CASE WHEN t.QT_EQUIP_TV = 88888 THEN c.QT_EQUIP_TV ELSE t.QT_EQUIP_TV END, 0) + coalesce(CASE WHEN t.QT_EQUIP_LOUSA_DIGITAL = 88888 THEN c.QT_EQUIP_LOUSA_DIGITAL ELSE t.QT_EQUIP_LOUSA_DIGITAL END, 0) + coalesce(CASE WHEN t.QT_EQUIP_MULTIMIDIA = 88888 THEN c.QT_EQUIP_MULTIMIDIA ELSE t.QT_EQUIP_MULTIMIDIA END, 0) + coalesce(t.QT_EQUIP_VIDEOCASSETE, 0) + coalesce(t.QT_EQUIP_PARABOLICA, 0) + coalesce(t.QT_EQUIP_COPIADORA, 0) + coalesce(t.QT_EQUIP_RETROPROJETOR, 0) + coalesce(t.QT_EQUIP_IMPRESSORA, 0) + coalesce(t.QT_EQUIP_IMPRESSORA_MULT, 0) + coalesce(t.QT_EQUIP_FAX, 0) + coalesce(t.QT_EQUIP_FOTO, 0) + coalesce(t.QT_COMP_ALUNO, 0) + coalesce(CASE WHEN t.QT_DESKTOP_ALUNO = 88888 THEN c.QT_DESKTOP_ALUNO ELSE t.QT_DESKTOP_ALUNO END, 0) + coalesce(CASE WHEN t.QT_COMP_PORTATIL_ALUNO = 88888 THEN c.QT_COMP_PORTATIL_ALUNO ELSE t.QT_COMP_PORTATIL_ALUNO END, 0) + coalesce(CASE WHEN t.QT_TABLET_ALUNO = 88888 THEN c.QT_TABLET_ALUNO ELSE t.QT_TABLET_ALUNO END, 0) + coalesce(t.QT_COMPUTADOR, 0) + coalesce(t.QT_COMP_ADMINISTRATIVO, 0)) AS QT_EQUIPAMENTOS, (0  + CASE WHEN IN_ALMOXARIFADO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_AREA_VERDE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_AUDITORIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_FORA_PREDIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_DENTRO_PREDIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_EI = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_PNE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_FUNCIONARIOS = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BANHEIRO_CHUVEIRO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BERCARIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BIBLIOTECA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_BIBLIOTECA_SALA_LEITURA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_COZINHA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DESPENSA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DORMITORIO_ALUNO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DORMITORIO_PROFESSOR = '1' THEN 1 ELSE 0 END + CASE WHEN IN_LABORATORIO_CIENCIAS = '1' THEN 1 ELSE 0 END + CASE WHEN IN_LABORATORIO_INFORMATICA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PATIO_COBERTO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PATIO_DESCOBERTO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PARQUE_INFANTIL = '1' THEN 1 ELSE 0 END + CASE WHEN IN_PISCINA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_QUADRA_ESPORTES = '1' THEN 1 ELSE 0 END + CASE WHEN IN_QUADRA_ESPORTES_COBERTA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_QUADRA_ESPORTES_DESCOBERTA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_REFEITORIO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_ATELIE_ARTES = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_MUSICA_CORAL = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_ESTUDIO_DANCA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_MULTIUSO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_DIRETORIA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_LEITURA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_PROFESSOR = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_REPOUSO_ALUNO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SECRETARIA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_SALA_ATENDIMENTO_ESPECIAL = '1' THEN 1 ELSE 0 END + CASE WHEN IN_TERREIRAO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_VIVEIRO = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DEPENDENCIAS_PNE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_LAVANDERIA = '1' THEN 1 ELSE 0 END + CASE WHEN IN_DEPENDENCIAS_OUTRAS = '1' THEN 1 ELSE 0 END + CASE WHEN IN_ESPACO_ATIVIDADE = '1' THEN 1 ELSE 0 END + CASE WHEN IN_ESPACO_EQUIPAMENTO = '1' THEN 1 ELSE 0 END) AS QT_INFRAESTRUTURA
        FROM t JOIN c USING (NU_ANO_CENSO)
    )
    SELECT ID_CIDADE_ANO, CAST(sum(QT_DIURNO) AS BIGINT) AS QT_DIURNO, CAST(sum(QT_NOTURNO) AS BIGINT) AS QT_NOTURNO,
           CAST(sum(QT_EAD) AS BIGINT) AS QT_EAD, CAST(sum(QT_ALIMENTACAO) AS BIGINT) AS QT_ALIMENTACAO,
           CAST(sum(QT_INTERNET) AS BIGINT) AS QT_INTERNET, CAST(sum(QT_EQUIPAMENTOS) AS BIGINT) AS QT_EQUIPAMENTOS,
           CAST(sum(QT_INFRAESTRUTURA) AS BIGINT) AS QT_INFRAESTRUTURA
    FROM s GROUP BY 1
)
SELECT * FROM census_city
