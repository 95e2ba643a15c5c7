-- The item bank written partitioned by edition and read back.
SELECT *, nullif(regexp_extract(SOURCE_FILE, '([0-9]{4})', 1), '') AS ANO FROM exam_items
