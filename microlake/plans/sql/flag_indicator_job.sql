-- Schools offering meals as 1, others 0.
SELECT NU_ANO_CENSO, CO_ENTIDADE, CASE WHEN IN_ALIMENTACAO = '1' THEN 1 ELSE 0 END AS QT_ALIMENTACAO FROM school_census
