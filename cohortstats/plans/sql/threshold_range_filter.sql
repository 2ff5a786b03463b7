SELECT *
FROM student_records
WHERE age BETWEEN 15 AND 17 AND goout >= 3 AND attendancerate <= 0.8 AND study_hours >= 1.5
