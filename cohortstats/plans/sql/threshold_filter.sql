SELECT * FROM student_records WHERE goout >= 3 AND attendancerate <= 0.8
