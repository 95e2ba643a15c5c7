-- Data rows per dataset and raw file.
SELECT dataset, SOURCE_FILE, count(*) AS linhas FROM (
    SELECT 'enem' AS dataset, SOURCE_FILE FROM exam_entries UNION ALL
    SELECT 'enem', SOURCE_FILE FROM exam_entries_legacy UNION ALL
    SELECT 'itens-prova', SOURCE_FILE FROM exam_items UNION ALL
    SELECT 'censo-escolar', SOURCE_FILE FROM school_census
) GROUP BY 1, 2
