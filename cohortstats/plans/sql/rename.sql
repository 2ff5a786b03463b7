SELECT record_id, age, race, romantic, goout AS going_out,
       attendancerate AS attendance_rate, gpa
FROM student_records
