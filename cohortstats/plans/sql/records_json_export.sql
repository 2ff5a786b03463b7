SELECT * FROM student_records
