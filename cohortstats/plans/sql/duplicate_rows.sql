SELECT * FROM student_records
EXCEPT ALL
SELECT * FROM unique_records
