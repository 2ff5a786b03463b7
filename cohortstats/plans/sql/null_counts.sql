SELECT column_no, column_name, data_type, count(*) - count(present) AS null_count,
       (sum(count(*) - count(present)) OVER ())::BIGINT AS missing_cells
FROM table_cells
WHERE table_name = 'student_records'
GROUP BY column_no, column_name, data_type
