SELECT school_id, goout,
       count(*) AS total_count,
       count(*) FILTER (gpa = 4) AS perfect_gpa_count,
       count(*) FILTER (gpa = 4) / count(*) * 100 AS perfect_gpa_percentage
FROM student_records
GROUP BY school_id, goout
