SELECT student_id, term, count(DISTINCT record_id) AS record_count, count(*) AS row_count,
       count(DISTINCT gpa) + max((gpa IS NULL)::INTEGER) AS gpa_variants,
       min(gpa) AS min_gpa, max(gpa) AS max_gpa
FROM student_records
WHERE student_id IS NOT NULL AND term IS NOT NULL
GROUP BY student_id, term
HAVING count(DISTINCT record_id) > 1
