SELECT record_id,
       concat_ws(',',
                 if(age NOT BETWEEN 10 AND 25, 'age', NULL),
                 if(romantic NOT BETWEEN 0 AND 1, 'romantic', NULL),
                 if(goout NOT BETWEEN 1 AND 5, 'goout', NULL),
                 if(attendancerate NOT BETWEEN 0 AND 1, 'attendancerate', NULL),
                 if(gpa IS NULL OR gpa NOT BETWEEN 0 AND 4, 'gpa', NULL)) AS failed_columns,
       count(*) AS row_count
FROM student_records
WHERE failed_columns <> ''
GROUP BY record_id, failed_columns
