-- Per census year, one more than the largest informed value of each sentinel count.
SELECT NU_ANO_CENSO, max(CASE WHEN regexp_full_match(QT_EQUIP_DVD, '[0-9]+') THEN TRY_CAST(QT_EQUIP_DVD AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_EQUIP_DVD, '[0-9]+') THEN TRY_CAST(QT_EQUIP_DVD AS INTEGER) END <> 88888) + 1 AS QT_EQUIP_DVD, max(CASE WHEN regexp_full_match(QT_EQUIP_SOM, '[0-9]+') THEN TRY_CAST(QT_EQUIP_SOM AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_EQUIP_SOM, '[0-9]+') THEN TRY_CAST(QT_EQUIP_SOM AS INTEGER) END <> 88888) + 1 AS QT_EQUIP_SOM, max(CASE WHEN regexp_full_match(QT_EQUIP_TV, '[0-9]+') THEN TRY_CAST(QT_EQUIP_TV AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_EQUIP_TV, '[0-9]+') THEN TRY_CAST(QT_EQUIP_TV AS INTEGER) END <> 88888) + 1 AS QT_EQUIP_TV, max(CASE WHEN regexp_full_match(QT_EQUIP_LOUSA_DIGITAL, '[0-9]+') THEN TRY_CAST(QT_EQUIP_LOUSA_DIGITAL AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_EQUIP_LOUSA_DIGITAL, '[0-9]+') THEN TRY_CAST(QT_EQUIP_LOUSA_DIGITAL AS INTEGER) END <> 88888) + 1 AS QT_EQUIP_LOUSA_DIGITAL, max(CASE WHEN regexp_full_match(QT_EQUIP_MULTIMIDIA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_MULTIMIDIA AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_EQUIP_MULTIMIDIA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_MULTIMIDIA AS INTEGER) END <> 88888) + 1 AS QT_EQUIP_MULTIMIDIA, max(CASE WHEN regexp_full_match(QT_DESKTOP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_DESKTOP_ALUNO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_DESKTOP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_DESKTOP_ALUNO AS INTEGER) END <> 88888) + 1 AS QT_DESKTOP_ALUNO, max(CASE WHEN regexp_full_match(QT_COMP_PORTATIL_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_PORTATIL_ALUNO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_COMP_PORTATIL_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_PORTATIL_ALUNO AS INTEGER) END <> 88888) + 1 AS QT_COMP_PORTATIL_ALUNO, max(CASE WHEN regexp_full_match(QT_TABLET_ALUNO, '[0-9]+') THEN TRY_CAST(QT_TABLET_ALUNO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_TABLET_ALUNO, '[0-9]+') THEN TRY_CAST(QT_TABLET_ALUNO AS INTEGER) END <> 88888) + 1 AS QT_TABLET_ALUNO, max(CASE WHEN regexp_full_match(QT_PROF_ADMINISTRATIVOS, '[0-9]+') THEN TRY_CAST(QT_PROF_ADMINISTRATIVOS AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_ADMINISTRATIVOS, '[0-9]+') THEN TRY_CAST(QT_PROF_ADMINISTRATIVOS AS INTEGER) END <> 88888) + 1 AS QT_PROF_ADMINISTRATIVOS, max(CASE WHEN regexp_full_match(QT_PROF_SERVICOS_GERAIS, '[0-9]+') THEN TRY_CAST(QT_PROF_SERVICOS_GERAIS AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_SERVICOS_GERAIS, '[0-9]+') THEN TRY_CAST(QT_PROF_SERVICOS_GERAIS AS INTEGER) END <> 88888) + 1 AS QT_PROF_SERVICOS_GERAIS, max(CASE WHEN regexp_full_match(QT_PROF_BIBLIOTECARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_BIBLIOTECARIO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_BIBLIOTECARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_BIBLIOTECARIO AS INTEGER) END <> 88888) + 1 AS QT_PROF_BIBLIOTECARIO, max(CASE WHEN regexp_full_match(QT_PROF_SAUDE, '[0-9]+') THEN TRY_CAST(QT_PROF_SAUDE AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_SAUDE, '[0-9]+') THEN TRY_CAST(QT_PROF_SAUDE AS INTEGER) END <> 88888) + 1 AS QT_PROF_SAUDE, max(CASE WHEN regexp_full_match(QT_PROF_COORDENADOR, '[0-9]+') THEN TRY_CAST(QT_PROF_COORDENADOR AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_COORDENADOR, '[0-9]+') THEN TRY_CAST(QT_PROF_COORDENADOR AS INTEGER) END <> 88888) + 1 AS QT_PROF_COORDENADOR, max(CASE WHEN regexp_full_match(QT_PROF_FONAUDIOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_FONAUDIOLOGO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_FONAUDIOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_FONAUDIOLOGO AS INTEGER) END <> 88888) + 1 AS QT_PROF_FONAUDIOLOGO, max(CASE WHEN regexp_full_match(QT_PROF_NUTRICIONISTA, '[0-9]+') THEN TRY_CAST(QT_PROF_NUTRICIONISTA AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_NUTRICIONISTA, '[0-9]+') THEN TRY_CAST(QT_PROF_NUTRICIONISTA AS INTEGER) END <> 88888) + 1 AS QT_PROF_NUTRICIONISTA, max(CASE WHEN regexp_full_match(QT_PROF_PSICOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_PSICOLOGO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_PSICOLOGO, '[0-9]+') THEN TRY_CAST(QT_PROF_PSICOLOGO AS INTEGER) END <> 88888) + 1 AS QT_PROF_PSICOLOGO, max(CASE WHEN regexp_full_match(QT_PROF_ALIMENTACAO, '[0-9]+') THEN TRY_CAST(QT_PROF_ALIMENTACAO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_ALIMENTACAO, '[0-9]+') THEN TRY_CAST(QT_PROF_ALIMENTACAO AS INTEGER) END <> 88888) + 1 AS QT_PROF_ALIMENTACAO, max(CASE WHEN regexp_full_match(QT_PROF_PEDAGOGIA, '[0-9]+') THEN TRY_CAST(QT_PROF_PEDAGOGIA AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_PEDAGOGIA, '[0-9]+') THEN TRY_CAST(QT_PROF_PEDAGOGIA AS INTEGER) END <> 88888) + 1 AS QT_PROF_PEDAGOGIA, max(CASE WHEN regexp_full_match(QT_PROF_SECRETARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_SECRETARIO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_SECRETARIO, '[0-9]+') THEN TRY_CAST(QT_PROF_SECRETARIO AS INTEGER) END <> 88888) + 1 AS QT_PROF_SECRETARIO, max(CASE WHEN regexp_full_match(QT_PROF_SEGURANCA, '[0-9]+') THEN TRY_CAST(QT_PROF_SEGURANCA AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_SEGURANCA, '[0-9]+') THEN TRY_CAST(QT_PROF_SEGURANCA AS INTEGER) END <> 88888) + 1 AS QT_PROF_SEGURANCA, max(CASE WHEN regexp_full_match(QT_PROF_MONITORES, '[0-9]+') THEN TRY_CAST(QT_PROF_MONITORES AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_MONITORES, '[0-9]+') THEN TRY_CAST(QT_PROF_MONITORES AS INTEGER) END <> 88888) + 1 AS QT_PROF_MONITORES, max(CASE WHEN regexp_full_match(QT_PROF_GESTAO, '[0-9]+') THEN TRY_CAST(QT_PROF_GESTAO AS INTEGER) END) FILTER (WHERE CASE WHEN regexp_full_match(QT_PROF_GESTAO, '[0-9]+') THEN TRY_CAST(QT_PROF_GESTAO AS INTEGER) END <> 88888) + 1 AS QT_PROF_GESTAO FROM school_census GROUP BY 1
