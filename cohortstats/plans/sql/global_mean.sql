SELECT avg(age) AS avg_age FROM student_records
