WITH stacked AS (
    SELECT gpa,
           unnest(['age', 'goout', 'attendancerate', 'study_hours', 'free_time',
                   'test_score']) AS factor_name,
           unnest([age, goout, attendancerate, study_hours, free_time, test_score]) AS raw_value
    FROM student_records
), numbers AS (
    SELECT *, if(isnan(raw_value), NULL, raw_value) AS v FROM stacked
)
SELECT factor_name, max(mean) AS split_mean,
       count(*) FILTER (v > mean + 1e-9) AS above_count,
       count(*) FILTER (v < mean - 1e-9) AS below_count,
       avg(gpa) FILTER (v > mean + 1e-9) AS avg_gpa_above,
       avg(gpa) FILTER (v < mean - 1e-9) AS avg_gpa_below
FROM (SELECT *, avg(v) OVER (PARTITION BY factor_name) AS mean FROM numbers)
GROUP BY factor_name
