WITH levels AS (
    SELECT 'age' AS factor_name, age::VARCHAR AS factor_level, gpa FROM student_records
    UNION ALL SELECT 'race', race::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'romantic', romantic::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'goout', goout::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'free_time', free_time::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'has_job', has_job::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'parent_education', parent_education::VARCHAR, gpa FROM student_records
), overall AS (
    SELECT nullif(count(*) FILTER (gpa = 4), 0) / count(*) * 100 FROM student_records
)
SELECT factor_name, factor_level,
       count(*) AS total_count,
       count(*) FILTER (gpa = 4) AS perfect_gpa_count,
       count(*) FILTER (gpa = 4) / count(*) * 100 AS perfect_gpa_percentage,
       perfect_gpa_percentage / (FROM overall) AS lift
FROM levels
GROUP BY factor_name, factor_level
