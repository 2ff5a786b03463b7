SELECT school_id, count(*) AS total_count, count(*) FILTER (gpa = 4) AS perfect_gpa_count
FROM student_records
GROUP BY school_id
