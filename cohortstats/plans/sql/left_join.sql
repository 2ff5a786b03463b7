SELECT school_id, count(*) AS total_count,
       nullif(count(school_id) FILTER (gpa = 4), 0) AS perfect_gpa_count
FROM student_records
GROUP BY school_id
