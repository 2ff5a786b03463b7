SELECT goout, gpa, count(*) AS row_count
FROM student_records
GROUP BY goout, gpa
QUALIFY row_number() OVER (PARTITION BY goout ORDER BY count(*) DESC, gpa NULLS LAST) = 1
