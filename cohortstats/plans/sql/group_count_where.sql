SELECT school_id, count(*) AS perfect_gpa_count
FROM student_records
WHERE gpa = 4
GROUP BY school_id
