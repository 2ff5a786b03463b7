SELECT count(*) AS row_count,
       (SELECT count(*)::INTEGER FROM (DESCRIBE student_records)) AS column_count
FROM student_records
