SELECT column_name, count(DISTINCT [present]) AS distinct_count
FROM table_cells
WHERE table_name = 'student_records'
  AND column_name IN ('record_id', 'age', 'race', 'romantic', 'goout', 'attendancerate', 'gpa')
GROUP BY column_no, column_name, data_type
