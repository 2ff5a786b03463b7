SELECT school_id, count(*) AS total_count
FROM student_records
GROUP BY school_id
