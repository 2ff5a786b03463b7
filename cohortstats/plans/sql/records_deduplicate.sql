SELECT record_id, student_id, term, gpa, recorded_at,
       count(*) OVER (PARTITION BY student_id, term) - 1 AS dropped_count
FROM student_records
WHERE student_id IS NOT NULL AND term IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id, term ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1
UNION ALL
SELECT record_id, student_id, term, gpa, recorded_at, count(*) - 1
FROM student_records
WHERE student_id IS NULL OR term IS NULL
GROUP BY ALL
