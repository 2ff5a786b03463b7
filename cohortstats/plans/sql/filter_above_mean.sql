SELECT record_id, age, race, romantic, goout, attendancerate, gpa
FROM student_records
WHERE age > (SELECT avg(age) FROM student_records)
