SELECT data_type, count(*) AS column_count,
       string_agg(column_name, ',' ORDER BY column_no) AS column_names,
       sum(null_count)::BIGINT AS missing_cells
FROM (
    SELECT column_no, column_name, data_type, count(*) - count(present) AS null_count
    FROM table_cells
    WHERE table_name = 'student_records'
    GROUP BY column_no, column_name, data_type
)
GROUP BY data_type
