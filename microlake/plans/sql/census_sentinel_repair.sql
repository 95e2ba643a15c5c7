-- Staff and equipment counts with 88888 replaced by one more than the year's largest other value.
WITH t AS (SELECT NU_ANO_CENSO, CO_ENTIDADE , CASE WHEN regexp_full_match(QT_EQUIP_DVD, '[0-9]+') THEN TRY_CAST(QT_EQUIP_DVD AS INTEGER) END AS QT_EQUIP_DVD, CASE WHEN regexp_full_match(QT_EQUIP_SOM, '[0-9]+') THEN TRY_CAST(QT_EQUIP_SOM AS INTEGER) END AS QT_EQUIP_SOM, CASE WHEN regexp_full_match(QT_EQUIP_TV, '[0-9]+') THEN TRY_CAST(QT_EQUIP_TV AS INTEGER) END AS QT_EQUIP_TV, CASE WHEN regexp_full_match(QT_EQUIP_LOUSA_DIGITAL, '[0-9]+') THEN TRY_CAST(QT_EQUIP_LOUSA_DIGITAL AS INTEGER) END AS QT_EQUIP_LOUSA_DIGITAL, CASE WHEN regexp_full_match(QT_EQUIP_MULTIMIDIA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_MULTIMIDIA AS INTEGER) END AS QT_EQUIP_MULTIMIDIA, CASE WHEN regexp_full_match(QT_DESKTOP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_DESKTOP_ALUNO AS INTEGER) END AS QT_DESKTOP_ALUNO, CASE WHEN regexp_full_match(QT_COMP_PORTATIL_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_PORTATIL_ALUNO AS INTEGER) END AS QT_COMP_PORTATIL_ALUNO, CASE WHEN regexp_full_match(QT_TABLET_ALUNO, '[0-9]+') THEN TRY_CAST(QT_TABLET_ALUNO AS INTEGER) END AS QT_TABLET_ALUNO, CASE WHEN regexp_full_match(QT_PROF_ADMINISTRATIVOS, '[0-9]+') THEN TRY_CAST(QT_PROF_ADMINISTRATIVOS AS INTEGER) END AS QT_PROF_ADMINISTRATIVOS, CASE WHEN regexp_full_match(QT_PROF_SERVICOS_GERAIS, '[0-9]+') THEN TRY_CAST(QT_PROF_SERVICOS_GERAIS AS INTEGER) END AS QT_PROF_SERVICOS_GERAIS, CASE WHEN regexp_full_match(QT_PROF_BIBLIOTECARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_BIBLIOTECARIO AS INTEGER) END AS QT_PROF_BIBLIOTECARIO, CASE WHEN regexp_full_match(QT_PROF_SAUDE, '[0-9]+') THEN TRY_CAST(QT_PROF_SAUDE AS INTEGER) END AS QT_PROF_SAUDE, CASE WHEN regexp_full_match(QT_PROF_COORDENADOR, '[0-9]+') THEN TRY_CAST(QT_PROF_COORDENADOR AS INTEGER) END AS QT_PROF_COORDENADOR, CASE WHEN regexp_full_match(QT_PROF_FONAUDIOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_FONAUDIOLOGO AS INTEGER) END AS QT_PROF_FONAUDIOLOGO, CASE WHEN regexp_full_match(QT_PROF_NUTRICIONISTA, '[0-9]+') THEN TRY_CAST(QT_PROF_NUTRICIONISTA AS INTEGER) END AS QT_PROF_NUTRICIONISTA, CASE WHEN regexp_full_match(QT_PROF_PSICOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_PSICOLOGO AS INTEGER) END AS QT_PROF_PSICOLOGO, CASE WHEN regexp_full_match(QT_PROF_ALIMENTACAO, '[0-9]+') THEN TRY_CAST(QT_PROF_ALIMENTACAO AS INTEGER) END AS QT_PROF_ALIMENTACAO, CASE WHEN regexp_full_match(QT_PROF_PEDAGOGIA, '[0-9]+') THEN TRY_CAST(QT_PROF_PEDAGOGIA AS INTEGER) END AS QT_PROF_PEDAGOGIA, CASE WHEN regexp_full_match(QT_PROF_SECRETARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_SECRETARIO AS INTEGER) END AS QT_PROF_SECRETARIO, CASE WHEN regexp_full_match(QT_PROF_SEGURANCA, '[0-9]+') THEN TRY_CAST(QT_PROF_SEGURANCA AS INTEGER) END AS QT_PROF_SEGURANCA, CASE WHEN regexp_full_match(QT_PROF_MONITORES, '[0-9]+') THEN TRY_CAST(QT_PROF_MONITORES AS INTEGER) END AS QT_PROF_MONITORES, CASE WHEN regexp_full_match(QT_PROF_GESTAO, '[0-9]+') THEN TRY_CAST(QT_PROF_GESTAO AS INTEGER) END AS QT_PROF_GESTAO FROM school_census),
c AS (SELECT NU_ANO_CENSO , max(QT_EQUIP_DVD) FILTER (WHERE QT_EQUIP_DVD <> 88888) + 1 AS QT_EQUIP_DVD, max(QT_EQUIP_SOM) FILTER (WHERE QT_EQUIP_SOM <> 88888) + 1 AS QT_EQUIP_SOM, max(QT_EQUIP_TV) FILTER (WHERE QT_EQUIP_TV <> 88888) + 1 AS QT_EQUIP_TV, max(QT_EQUIP_LOUSA_DIGITAL) FILTER (WHERE QT_EQUIP_LOUSA_DIGITAL <> 88888) + 1 AS QT_EQUIP_LOUSA_DIGITAL, max(QT_EQUIP_MULTIMIDIA) FILTER (WHERE QT_EQUIP_MULTIMIDIA <> 88888) + 1 AS QT_EQUIP_MULTIMIDIA, max(QT_DESKTOP_ALUNO) FILTER (WHERE QT_DESKTOP_ALUNO <> 88888) + 1 AS QT_DESKTOP_ALUNO, max(QT_COMP_PORTATIL_ALUNO) FILTER (WHERE QT_COMP_PORTATIL_ALUNO <> 88888) + 1 AS QT_COMP_PORTATIL_ALUNO, max(QT_TABLET_ALUNO) FILTER (WHERE QT_TABLET_ALUNO <> 88888) + 1 AS QT_TABLET_ALUNO, max(QT_PROF_ADMINISTRATIVOS) FILTER (WHERE QT_PROF_ADMINISTRATIVOS <> 88888) + 1 AS QT_PROF_ADMINISTRATIVOS, max(QT_PROF_SERVICOS_GERAIS) FILTER (WHERE QT_PROF_SERVICOS_GERAIS <> 88888) + 1 AS QT_PROF_SERVICOS_GERAIS, max(QT_PROF_BIBLIOTECARIO) FILTER (WHERE QT_PROF_BIBLIOTECARIO <> 88888) + 1 AS QT_PROF_BIBLIOTECARIO, max(QT_PROF_SAUDE) FILTER (WHERE QT_PROF_SAUDE <> 88888) + 1 AS QT_PROF_SAUDE, max(QT_PROF_COORDENADOR) FILTER (WHERE QT_PROF_COORDENADOR <> 88888) + 1 AS QT_PROF_COORDENADOR, max(QT_PROF_FONAUDIOLOGO) FILTER (WHERE QT_PROF_FONAUDIOLOGO <> 88888) + 1 AS QT_PROF_FONAUDIOLOGO, max(QT_PROF_NUTRICIONISTA) FILTER (WHERE QT_PROF_NUTRICIONISTA <> 88888) + 1 AS QT_PROF_NUTRICIONISTA, max(QT_PROF_PSICOLOGO) FILTER (WHERE QT_PROF_PSICOLOGO <> 88888) + 1 AS QT_PROF_PSICOLOGO, max(QT_PROF_ALIMENTACAO) FILTER (WHERE QT_PROF_ALIMENTACAO <> 88888) + 1 AS QT_PROF_ALIMENTACAO, max(QT_PROF_PEDAGOGIA) FILTER (WHERE QT_PROF_PEDAGOGIA <> 88888) + 1 AS QT_PROF_PEDAGOGIA, max(QT_PROF_SECRETARIO) FILTER (WHERE QT_PROF_SECRETARIO <> 88888) + 1 AS QT_PROF_SECRETARIO, max(QT_PROF_SEGURANCA) FILTER (WHERE QT_PROF_SEGURANCA <> 88888) + 1 AS QT_PROF_SEGURANCA, max(QT_PROF_MONITORES) FILTER (WHERE QT_PROF_MONITORES <> 88888) + 1 AS QT_PROF_MONITORES, max(QT_PROF_GESTAO) FILTER (WHERE QT_PROF_GESTAO <> 88888) + 1 AS QT_PROF_GESTAO FROM t GROUP BY 1)
SELECT t.NU_ANO_CENSO, t.CO_ENTIDADE , CASE WHEN t.QT_EQUIP_DVD = 88888 THEN c.QT_EQUIP_DVD ELSE t.QT_EQUIP_DVD END AS QT_EQUIP_DVD, CASE WHEN t.QT_EQUIP_SOM = 88888 THEN c.QT_EQUIP_SOM ELSE t.QT_EQUIP_SOM END AS QT_EQUIP_SOM, CASE WHEN t.QT_EQUIP_TV = 88888 THEN c.QT_EQUIP_TV ELSE t.QT_EQUIP_TV END AS QT_EQUIP_TV, CASE WHEN t.QT_EQUIP_LOUSA_DIGITAL = 88888 THEN c.QT_EQUIP_LOUSA_DIGITAL ELSE t.QT_EQUIP_LOUSA_DIGITAL END AS QT_EQUIP_LOUSA_DIGITAL, CASE WHEN t.QT_EQUIP_MULTIMIDIA = 88888 THEN c.QT_EQUIP_MULTIMIDIA ELSE t.QT_EQUIP_MULTIMIDIA END AS QT_EQUIP_MULTIMIDIA, CASE WHEN t.QT_DESKTOP_ALUNO = 88888 THEN c.QT_DESKTOP_ALUNO ELSE t.QT_DESKTOP_ALUNO END AS QT_DESKTOP_ALUNO, CASE WHEN t.QT_COMP_PORTATIL_ALUNO = 88888 THEN c.QT_COMP_PORTATIL_ALUNO ELSE t.QT_COMP_PORTATIL_ALUNO END AS QT_COMP_PORTATIL_ALUNO, CASE WHEN t.QT_TABLET_ALUNO = 88888 THEN c.QT_TABLET_ALUNO ELSE t.QT_TABLET_ALUNO END AS QT_TABLET_ALUNO, CASE WHEN t.QT_PROF_ADMINISTRATIVOS = 88888 THEN c.QT_PROF_ADMINISTRATIVOS ELSE t.QT_PROF_ADMINISTRATIVOS END AS QT_PROF_ADMINISTRATIVOS, CASE WHEN t.QT_PROF_SERVICOS_GERAIS = 88888 THEN c.QT_PROF_SERVICOS_GERAIS ELSE t.QT_PROF_SERVICOS_GERAIS END AS QT_PROF_SERVICOS_GERAIS, CASE WHEN t.QT_PROF_BIBLIOTECARIO = 88888 THEN c.QT_PROF_BIBLIOTECARIO ELSE t.QT_PROF_BIBLIOTECARIO END AS QT_PROF_BIBLIOTECARIO, CASE WHEN t.QT_PROF_SAUDE = 88888 THEN c.QT_PROF_SAUDE ELSE t.QT_PROF_SAUDE END AS QT_PROF_SAUDE, CASE WHEN t.QT_PROF_COORDENADOR = 88888 THEN c.QT_PROF_COORDENADOR ELSE t.QT_PROF_COORDENADOR END AS QT_PROF_COORDENADOR, CASE WHEN t.QT_PROF_FONAUDIOLOGO = 88888 THEN c.QT_PROF_FONAUDIOLOGO ELSE t.QT_PROF_FONAUDIOLOGO END AS QT_PROF_FONAUDIOLOGO, CASE WHEN t.QT_PROF_NUTRICIONISTA = 88888 THEN c.QT_PROF_NUTRICIONISTA ELSE t.QT_PROF_NUTRICIONISTA END AS QT_PROF_NUTRICIONISTA, CASE WHEN t.QT_PROF_PSICOLOGO = 88888 THEN c.QT_PROF_PSICOLOGO ELSE t.QT_PROF_PSICOLOGO END AS QT_PROF_PSICOLOGO, CASE WHEN t.QT_PROF_ALIMENTACAO = 88888 THEN c.QT_PROF_ALIMENTACAO ELSE t.QT_PROF_ALIMENTACAO END AS QT_PROF_ALIMENTACAO, CASE WHEN t.QT_PROF_PEDAGOGIA = 88888 THEN c.QT_PROF_PEDAGOGIA ELSE t.QT_PROF_PEDAGOGIA END AS QT_PROF_PEDAGOGIA, CASE WHEN t.QT_PROF_SECRETARIO = 88888 THEN c.QT_PROF_SECRETARIO ELSE t.QT_PROF_SECRETARIO END AS QT_PROF_SECRETARIO, CASE WHEN t.QT_PROF_SEGURANCA = 88888 THEN c.QT_PROF_SEGURANCA ELSE t.QT_PROF_SEGURANCA END AS QT_PROF_SEGURANCA, CASE WHEN t.QT_PROF_MONITORES = 88888 THEN c.QT_PROF_MONITORES ELSE t.QT_PROF_MONITORES END AS QT_PROF_MONITORES, CASE WHEN t.QT_PROF_GESTAO = 88888 THEN c.QT_PROF_GESTAO ELSE t.QT_PROF_GESTAO END AS QT_PROF_GESTAO FROM t JOIN c USING (NU_ANO_CENSO)
