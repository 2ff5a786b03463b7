SELECT column_no, column_name, data_type, count(*) AS row_count,
       count(*) - count(present) AS null_count,
       count(DISTINCT [present]) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value,
       min(moment) AS min_time, max(moment) AS max_time
FROM table_cells
WHERE table_name = 'student_records'
GROUP BY column_no, column_name, data_type
