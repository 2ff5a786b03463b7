SELECT goout, gpa, count(*) AS row_count, max(count(*)) OVER (PARTITION BY goout) AS max_count
FROM student_records
GROUP BY goout, gpa
QUALIFY row_count = max_count
