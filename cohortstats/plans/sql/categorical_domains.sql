SELECT column_name, present AS column_value, count(*) AS row_count
FROM table_cells
WHERE table_name = 'student_surveys' AND data_type = 'string'
GROUP BY column_name, present
