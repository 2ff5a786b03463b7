SELECT school_id, count(*) AS total_count, count(gpa) AS graded_count,
       count(gpa) / count(*) * 100 AS graded_percentage
FROM student_records
GROUP BY school_id
