WITH stacked AS (
    SELECT school_id,
           unnest(['age', 'romantic', 'goout', 'attendancerate', 'gpa', 'study_hours',
                   'free_time', 'test_score']) AS column_name,
           unnest([age, romantic, goout, attendancerate, gpa, study_hours, free_time,
                   test_score]) AS raw_value
    FROM student_records
), numbers AS (
    SELECT *, if(isnan(raw_value), NULL, raw_value) AS v FROM stacked
)
SELECT school_id, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) + max((v IS NULL)::INTEGER) AS distinct_count,
       min(v) AS min_value, max(v) AS max_value
FROM numbers
GROUP BY school_id, column_name
