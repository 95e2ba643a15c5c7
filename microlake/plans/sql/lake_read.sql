-- The item bank as read with its schema.
SELECT * FROM exam_items
