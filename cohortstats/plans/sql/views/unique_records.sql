-- Each record once.
SELECT DISTINCT * FROM student_records
