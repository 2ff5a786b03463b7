SELECT row_number() OVER (ORDER BY goout NULLS FIRST, gpa DESC NULLS LAST, record_id) AS row_no,
       record_id, goout, gpa
FROM student_records
