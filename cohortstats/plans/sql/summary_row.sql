SELECT avg(age) AS avg_age, avg(gpa) AS avg_gpa,
       (SELECT count(*) FROM schools) AS school_count,
       (SELECT count(*) FROM class_gpa_lists) AS class_count
FROM student_records
