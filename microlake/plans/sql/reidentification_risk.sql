-- Candidates whose profile nobody else in the edition has, with every column and with each one withheld.
WITH exam AS (FROM exam_entries UNION ALL BY NAME FROM exam_entries_legacy),
profiles(NU_ANO, omitida, NU_INSCRICAO, p0, p1, p2, p3, p4, p5, p6, p7, p8, p9, p10) AS (
    SELECT DISTINCT NU_ANO, 'nenhuma' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_FAIXA_ETARIA' AS omitida, NU_INSCRICAO, NULL, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_SEXO' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, NULL, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_ESTADO_CIVIL' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, NULL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_COR_RACA' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, NULL, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_NACIONALIDADE' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, NULL, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_ST_CONCLUSAO' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, NULL, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_ANO_CONCLUIU' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, NULL, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_ESCOLA' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, NULL, TP_ENSINO, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'TP_ENSINO' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, NULL, IN_TREINEIRO, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'IN_TREINEIRO' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, NULL, CO_MUNICIPIO_PROVA FROM exam
    UNION ALL SELECT DISTINCT NU_ANO, 'CO_MUNICIPIO_PROVA' AS omitida, NU_INSCRICAO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_NACIONALIDADE, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU, TP_ESCOLA, TP_ENSINO, IN_TREINEIRO, NULL FROM exam
), counted AS (SELECT *, count(*) OVER (PARTITION BY NU_ANO, omitida, p0, p1, p2, p3, p4, p5, p6, p7, p8, p9, p10) AS people FROM profiles)
SELECT NU_ANO, omitida, count(DISTINCT NU_INSCRICAO) AS candidatos, count(DISTINCT NU_INSCRICAO) FILTER (WHERE people = 1) AS unicos
FROM counted GROUP BY ALL
