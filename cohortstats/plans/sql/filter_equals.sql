SELECT record_id, age, race, romantic, goout, attendancerate, gpa
FROM student_records
WHERE gpa = 4
