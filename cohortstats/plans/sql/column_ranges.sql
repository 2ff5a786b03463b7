SELECT column_name, min(number) AS min_value, max(number) AS max_value,
       min(moment) AS min_time, max(moment) AS max_time
FROM table_cells
WHERE table_name = 'student_records' AND data_type <> 'string'
GROUP BY column_no, column_name, data_type
