-- Questionnaire key per exam row: SHA-256 of the answer set's text form and the salt.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO, sha256('{' || coalesce(Q001, 'null') || ', ' || coalesce(Q002, 'null') || ', ' || coalesce(Q003, 'null') || ', ' || coalesce(Q004, 'null') || ', ' || coalesce(CAST(Q005 AS VARCHAR), 'null') || ', ' || coalesce(Q006, 'null') || ', ' || coalesce(Q007, 'null') || ', ' || coalesce(Q008, 'null') || ', ' || coalesce(Q009, 'null') || ', ' || coalesce(Q010, 'null') || ', ' || coalesce(Q011, 'null') || ', ' || coalesce(Q012, 'null') || ', ' || coalesce(Q013, 'null') || ', ' || coalesce(Q014, 'null') || ', ' || coalesce(Q015, 'null') || ', ' || coalesce(Q016, 'null') || ', ' || coalesce(Q017, 'null') || ', ' || coalesce(Q018, 'null') || ', ' || coalesce(Q019, 'null') || ', ' || coalesce(Q020, 'null') || ', ' || coalesce(Q021, 'null') || ', ' || coalesce(Q022, 'null') || ', ' || coalesce(Q023, 'null') || ', ' || coalesce(Q024, 'null') || ', ' || coalesce(Q025, 'null') || ', ' || coalesce(Q026, 'null') || ', ' || coalesce(Q027, 'null') || '}' || 'wU0bRB') AS ID_QUESTIONARIO_SOCIO_ECONOMICO FROM exam
