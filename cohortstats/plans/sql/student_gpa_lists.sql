SELECT student_id, coalesce(list(gpa ORDER BY gpa) FILTER (gpa IS NOT NULL), []) AS gpa_list,
       count(*) AS row_count
FROM student_records
WHERE student_id IS NOT NULL
GROUP BY student_id
