SELECT goout, avg(gpa) AS avg_gpa
FROM student_records
GROUP BY goout
