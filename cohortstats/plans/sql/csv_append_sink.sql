SELECT record_id, age, nullif(race, '') AS race, romantic, goout, attendancerate, gpa
FROM student_records
