-- Both exam layouts stacked by column name.
SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy
