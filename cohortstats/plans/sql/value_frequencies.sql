SELECT goout, gpa, count(*) AS row_count
FROM student_records
GROUP BY goout, gpa
