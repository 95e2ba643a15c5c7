-- Placeholder tax ids as NULL.
SELECT NU_ANO_CENSO, CO_ENTIDADE, nullif(NU_CNPJ_ESCOLA_PRIVADA, '99999999999999') AS NU_CNPJ_ESCOLA_PRIVADA, nullif(NU_CNPJ_MANTENEDORA, '99999999999999') AS NU_CNPJ_MANTENEDORA FROM school_census
