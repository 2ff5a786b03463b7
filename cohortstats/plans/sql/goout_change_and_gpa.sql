WITH kept AS (
    SELECT student_id, term, goout, gpa
    FROM student_records
    WHERE student_id IS NOT NULL AND term IS NOT NULL AND goout IS NOT NULL AND gpa IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, term ORDER BY record_id DESC) = 1
)
SELECT a.goout AS goout_before, b.goout AS goout_after, count(*) AS pair_count,
       count(*) FILTER (b.gpa > a.gpa) AS improved_count,
       avg(a.gpa) AS avg_gpa_before, avg(b.gpa) AS avg_gpa_after
FROM kept a ASOF JOIN kept b ON a.student_id = b.student_id AND a.term < b.term
GROUP BY a.goout, b.goout
