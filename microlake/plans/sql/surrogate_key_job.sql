-- Conformed city-year key per census row.
SELECT sha256(NU_ANO_CENSO || coalesce(upper(replace(strip_accents(NO_MUNICIPIO), 'ß', 'ss')), '') || coalesce(SG_UF, '') || 'wU0bRB') AS ID_CIDADE_ANO, NU_ANO_CENSO, CO_ENTIDADE, NO_MUNICIPIO, SG_UF FROM school_census
