WITH names AS (
    SELECT unnest(['age', 'romantic', 'goout', 'attendancerate', 'gpa', 'study_hours', 'free_time',
                   'test_score']) AS name,
           unnest(generate_series(1, 8)) AS place
), records AS (
    SELECT [age, romantic, goout, attendancerate, gpa, study_hours, free_time, test_score] AS v
    FROM student_records
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, v[a.place] AS x, v[b.place] AS y
    FROM names a
    JOIN names b ON a.place < b.place
    LEFT JOIN records ON isfinite(v[a.place]) AND isfinite(v[b.place])
)
SELECT column_a, column_b, count(x) AS pair_count, covar_pop(x, y) AS covariance,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
