SELECT * FROM student_records ORDER BY record_id LIMIT 10
