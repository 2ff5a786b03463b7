WITH patterns AS (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (present IS NULL), '')
               AS missing_columns,
           (count(*) - count(present))::INTEGER AS missing_count
    FROM table_cells
    WHERE table_name = 'student_surveys'
    GROUP BY row_no
)
SELECT missing_columns, missing_count, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM student_surveys) * 100 AS row_percentage
FROM patterns
GROUP BY missing_columns, missing_count
