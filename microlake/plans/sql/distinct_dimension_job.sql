-- The participant dimension: distinct participant profiles with their key.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT DISTINCT sha256('{' || coalesce(TP_FAIXA_ETARIA, 'null') || ', ' || coalesce(TP_SEXO, 'null') || ', ' || coalesce(TP_ESTADO_CIVIL, 'null') || ', ' || coalesce(TP_COR_RACA, 'null') || ', ' || coalesce(TP_NACIONALIDADE, 'null') || ', ' || coalesce(TP_ST_CONCLUSAO, 'null') || ', ' || coalesce(TP_ANO_CONCLUIU, 'null') || ', ' || coalesce(TP_ESCOLA, 'null') || ', ' || coalesce(TP_ENSINO, 'null') || ', ' || coalesce(IN_TREINEIRO, 'null') || '}' || 'wU0bRB') AS ID_PARTICIPANTE, TP_FAIXA_ETARIA AS FAIXA_ETARIA, TP_SEXO AS SEXO, TP_ESTADO_CIVIL AS ESTADO_CIVIL, TP_COR_RACA AS COR_RACA, TP_NACIONALIDADE AS NACIONALIDADE, TP_ST_CONCLUSAO AS CONCLUSAO_ENSINO_MEDIO, TP_ANO_CONCLUIU AS ANO_CONCLUSAO_ENSINO_MEDIO, TP_ESCOLA AS TIPO_ESCOLA, TP_ENSINO AS TIPO_ENSINO, IN_TREINEIRO AS TREINEIRO FROM exam
