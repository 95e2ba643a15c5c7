-- Exam rows of both layouts in the newer one's shape, unchanged by the rebalance.
SELECT * FROM exam_entries
UNION ALL BY NAME
SELECT * EXCLUDE (IN_CERTIFICADO, NO_ENTIDADE_CERTIFICACAO, CO_UF_ENTIDADE_CERTIFICACAO, SG_UF_ENTIDADE_CERTIFICACAO, Q028, Q029, Q030, Q031, Q032, Q033, Q034, Q035, Q036, Q037, Q038, Q039, Q040, Q041, Q042, Q043, Q044, Q045, Q046, Q047, Q048, Q049, Q050)
FROM exam_entries_legacy
