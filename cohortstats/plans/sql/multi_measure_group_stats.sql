WITH stacked AS (
    SELECT romantic, race,
           unnest(['age', 'attendancerate', 'gpa', 'study_hours', 'test_score']) AS measure_name,
           unnest([age, attendancerate, gpa, study_hours, test_score]) AS raw_value
    FROM student_records
), numbers AS (
    SELECT *, if(isnan(raw_value), NULL, raw_value) AS v FROM stacked
)
SELECT romantic, race, measure_name, count(v) AS value_count,
       avg(v) AS avg_value,
       sqrt(coalesce(var_pop(v) FILTER (isfinite(v)), 0) + 0 * sum(v)) AS std_value,
       coalesce(var_pop(v) FILTER (isfinite(v)), 0) + 0 * sum(v) AS var_value,
       max(v) AS max_value,
       min(v) AS min_value,
       median(v) AS median_value,
       first(v ORDER BY repeats DESC, v) FILTER (v IS NOT NULL) AS mode_value
FROM (SELECT *, count(*) OVER (PARTITION BY romantic, race, measure_name, v) AS repeats
      FROM numbers)
GROUP BY romantic, race, measure_name
