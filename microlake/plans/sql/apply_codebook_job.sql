-- All coded exam columns decoded to the labels that the data dictionary has for their layout, other columns unchanged.
WITH books AS (SELECT CONJUNTO, COLUNA, map(list(CODIGO), list(ROTULO)) AS book FROM (SELECT DISTINCT * FROM code_labels) GROUP BY ALL),
     exam AS (SELECT *, 'exame-2017' AS layout FROM exam_entries UNION ALL BY NAME SELECT *, 'exame-2016' AS layout FROM exam_entries_legacy)
SELECT NU_INSCRICAO,
       NU_ANO,
       (SELECT book FROM books WHERE COLUNA = 'TP_FAIXA_ETARIA' AND CONJUNTO = layout)[TP_FAIXA_ETARIA] AS TP_FAIXA_ETARIA,
       TP_SEXO,
       (SELECT book FROM books WHERE COLUNA = 'TP_ESTADO_CIVIL' AND CONJUNTO = layout)[TP_ESTADO_CIVIL] AS TP_ESTADO_CIVIL,
       (SELECT book FROM books WHERE COLUNA = 'TP_COR_RACA' AND CONJUNTO = layout)[TP_COR_RACA] AS TP_COR_RACA,
       (SELECT book FROM books WHERE COLUNA = 'TP_NACIONALIDADE' AND CONJUNTO = layout)[TP_NACIONALIDADE] AS TP_NACIONALIDADE,
       (SELECT book FROM books WHERE COLUNA = 'TP_ST_CONCLUSAO' AND CONJUNTO = layout)[TP_ST_CONCLUSAO] AS TP_ST_CONCLUSAO,
       (SELECT book FROM books WHERE COLUNA = 'TP_ANO_CONCLUIU' AND CONJUNTO = layout)[TP_ANO_CONCLUIU] AS TP_ANO_CONCLUIU,
       (SELECT book FROM books WHERE COLUNA = 'TP_ESCOLA' AND CONJUNTO = layout)[TP_ESCOLA] AS TP_ESCOLA,
       (SELECT book FROM books WHERE COLUNA = 'TP_ENSINO' AND CONJUNTO = layout)[TP_ENSINO] AS TP_ENSINO,
       (SELECT book FROM books WHERE COLUNA = 'IN_TREINEIRO' AND CONJUNTO = layout)[IN_TREINEIRO] AS IN_TREINEIRO,
       CO_MUNICIPIO_ESC,
       NO_MUNICIPIO_ESC,
       CO_UF_ESC,
       SG_UF_ESC,
       (SELECT book FROM books WHERE COLUNA = 'TP_DEPENDENCIA_ADM_ESC' AND CONJUNTO = layout)[TP_DEPENDENCIA_ADM_ESC] AS TP_DEPENDENCIA_ADM_ESC,
       (SELECT book FROM books WHERE COLUNA = 'TP_LOCALIZACAO_ESC' AND CONJUNTO = layout)[TP_LOCALIZACAO_ESC] AS TP_LOCALIZACAO_ESC,
       (SELECT book FROM books WHERE COLUNA = 'TP_SIT_FUNC_ESC' AND CONJUNTO = layout)[TP_SIT_FUNC_ESC] AS TP_SIT_FUNC_ESC,
       CO_MUNICIPIO_PROVA,
       NO_MUNICIPIO_PROVA,
       CO_UF_PROVA,
       SG_UF_PROVA,
       (SELECT book FROM books WHERE COLUNA = 'TP_PRESENCA_CN' AND CONJUNTO = layout)[TP_PRESENCA_CN] AS TP_PRESENCA_CN,
       (SELECT book FROM books WHERE COLUNA = 'TP_PRESENCA_CH' AND CONJUNTO = layout)[TP_PRESENCA_CH] AS TP_PRESENCA_CH,
       (SELECT book FROM books WHERE COLUNA = 'TP_PRESENCA_LC' AND CONJUNTO = layout)[TP_PRESENCA_LC] AS TP_PRESENCA_LC,
       (SELECT book FROM books WHERE COLUNA = 'TP_PRESENCA_MT' AND CONJUNTO = layout)[TP_PRESENCA_MT] AS TP_PRESENCA_MT,
       CO_PROVA_CN,
       CO_PROVA_CH,
       CO_PROVA_LC,
       CO_PROVA_MT,
       NU_NOTA_CN,
       NU_NOTA_CH,
       NU_NOTA_LC,
       NU_NOTA_MT,
       TX_RESPOSTAS_CN,
       TX_RESPOSTAS_CH,
       TX_RESPOSTAS_LC,
       TX_RESPOSTAS_MT,
       (SELECT book FROM books WHERE COLUNA = 'TP_LINGUA' AND CONJUNTO = layout)[TP_LINGUA] AS TP_LINGUA,
       TX_GABARITO_CN,
       TX_GABARITO_CH,
       TX_GABARITO_LC,
       TX_GABARITO_MT,
       (SELECT book FROM books WHERE COLUNA = 'TP_STATUS_REDACAO' AND CONJUNTO = layout)[TP_STATUS_REDACAO] AS TP_STATUS_REDACAO,
       NU_NOTA_COMP1,
       NU_NOTA_COMP2,
       NU_NOTA_COMP3,
       NU_NOTA_COMP4,
       NU_NOTA_COMP5,
       NU_NOTA_REDACAO,
       (SELECT book FROM books WHERE COLUNA = 'Q001' AND CONJUNTO = layout)[Q001] AS Q001,
       (SELECT book FROM books WHERE COLUNA = 'Q002' AND CONJUNTO = layout)[Q002] AS Q002,
       (SELECT book FROM books WHERE COLUNA = 'Q003' AND CONJUNTO = layout)[Q003] AS Q003,
       (SELECT book FROM books WHERE COLUNA = 'Q004' AND CONJUNTO = layout)[Q004] AS Q004,
       Q005,
       (SELECT book FROM books WHERE COLUNA = 'Q006' AND CONJUNTO = layout)[Q006] AS Q006,
       (SELECT book FROM books WHERE COLUNA = 'Q007' AND CONJUNTO = layout)[Q007] AS Q007,
       (SELECT book FROM books WHERE COLUNA = 'Q008' AND CONJUNTO = layout)[Q008] AS Q008,
       (SELECT book FROM books WHERE COLUNA = 'Q009' AND CONJUNTO = layout)[Q009] AS Q009,
       (SELECT book FROM books WHERE COLUNA = 'Q010' AND CONJUNTO = layout)[Q010] AS Q010,
       (SELECT book FROM books WHERE COLUNA = 'Q011' AND CONJUNTO = layout)[Q011] AS Q011,
       (SELECT book FROM books WHERE COLUNA = 'Q012' AND CONJUNTO = layout)[Q012] AS Q012,
       (SELECT book FROM books WHERE COLUNA = 'Q013' AND CONJUNTO = layout)[Q013] AS Q013,
       (SELECT book FROM books WHERE COLUNA = 'Q014' AND CONJUNTO = layout)[Q014] AS Q014,
       (SELECT book FROM books WHERE COLUNA = 'Q015' AND CONJUNTO = layout)[Q015] AS Q015,
       (SELECT book FROM books WHERE COLUNA = 'Q016' AND CONJUNTO = layout)[Q016] AS Q016,
       (SELECT book FROM books WHERE COLUNA = 'Q017' AND CONJUNTO = layout)[Q017] AS Q017,
       (SELECT book FROM books WHERE COLUNA = 'Q018' AND CONJUNTO = layout)[Q018] AS Q018,
       (SELECT book FROM books WHERE COLUNA = 'Q019' AND CONJUNTO = layout)[Q019] AS Q019,
       (SELECT book FROM books WHERE COLUNA = 'Q020' AND CONJUNTO = layout)[Q020] AS Q020,
       (SELECT book FROM books WHERE COLUNA = 'Q021' AND CONJUNTO = layout)[Q021] AS Q021,
       (SELECT book FROM books WHERE COLUNA = 'Q022' AND CONJUNTO = layout)[Q022] AS Q022,
       (SELECT book FROM books WHERE COLUNA = 'Q023' AND CONJUNTO = layout)[Q023] AS Q023,
       (SELECT book FROM books WHERE COLUNA = 'Q024' AND CONJUNTO = layout)[Q024] AS Q024,
       (SELECT book FROM books WHERE COLUNA = 'Q025' AND CONJUNTO = layout)[Q025] AS Q025,
       (SELECT book FROM books WHERE COLUNA = 'Q026' AND CONJUNTO = layout)[Q026] AS Q026,
       (SELECT book FROM books WHERE COLUNA = 'Q027' AND CONJUNTO = layout)[Q027] AS Q027,
       SOURCE_FILE
FROM exam
