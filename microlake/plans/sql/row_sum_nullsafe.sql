-- Equipment counts summed per school with NULL as 0.
SELECT NU_ANO_CENSO, CO_ENTIDADE, CAST(coalesce(CASE WHEN regexp_full_match(QT_EQUIP_DVD, '[0-9]+') THEN TRY_CAST(QT_EQUIP_DVD AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_SOM, '[0-9]+') THEN TRY_CAST(QT_EQUIP_SOM AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_TV, '[0-9]+') THEN TRY_CAST(QT_EQUIP_TV AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_LOUSA_DIGITAL, '[0-9]+') THEN TRY_CAST(QT_EQUIP_LOUSA_DIGITAL AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_MULTIMIDIA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_MULTIMIDIA AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_VIDEOCASSETE, '[0-9]+') THEN TRY_CAST(QT_EQUIP_VIDEOCASSETE AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_PARABOLICA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_PARABOLICA AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_COPIADORA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_COPIADORA AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_RETROPROJETOR, '[0-9]+') THEN TRY_CAST(QT_EQUIP_RETROPROJETOR AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_IMPRESSORA, '[0-9]+') THEN TRY_CAST(QT_EQUIP_IMPRESSORA AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_IMPRESSORA_MULT, '[0-9]+') THEN TRY_CAST(QT_EQUIP_IMPRESSORA_MULT AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_FAX, '[0-9]+') THEN TRY_CAST(QT_EQUIP_FAX AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_EQUIP_FOTO, '[0-9]+') THEN TRY_CAST(QT_EQUIP_FOTO AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_COMP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_ALUNO AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_DESKTOP_ALUNO, '[0-9]+') THEN TRY_CAST(QT_DESKTOP_ALUNO AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_COMP_PORTATIL_ALUNO, '[0-9]+') THEN TRY_CAST(QT_COMP_PORTATIL_ALUNO AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_TABLET_ALUNO, '[0-9]+') THEN TRY_CAST(QT_TABLET_ALUNO AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_COMPUTADOR, '[0-9]+') THEN TRY_CAST(QT_COMPUTADOR AS INTEGER) END, 0) + coalesce(CASE WHEN regexp_full_match(QT_COMP_ADMINISTRATIVO, '[0-9]+') THEN TRY_CAST(QT_COMP_ADMINISTRATIVO AS INTEGER) END, 0) AS BIGINT) AS QT_EQUIPAMENTOS FROM school_census
