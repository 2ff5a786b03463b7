SELECT school_id, gpa AS mode_gpa, count(*) AS mode_count
FROM student_records
GROUP BY school_id, gpa
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY school_id)
