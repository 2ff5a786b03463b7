WITH stacked AS (
    SELECT 'race' AS factor_name, race::VARCHAR AS factor_level, gpa FROM student_records
    UNION ALL SELECT 'romantic', romantic::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'goout', goout::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'has_job', has_job::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'parent_education', parent_education::VARCHAR, gpa FROM student_records
    UNION ALL SELECT 'school_id', school_id::VARCHAR, gpa FROM student_records
), used AS (
    SELECT * FROM stacked WHERE factor_level IS NOT NULL AND gpa BETWEEN 0 AND 4
), levels AS (
    SELECT factor_name, count(*) AS n, count(*) FILTER (gpa = 4) AS hits, var_pop(gpa) AS variance
    FROM used
    GROUP BY factor_name, factor_level
), totals AS (
    SELECT factor_name, nullif(var_pop(gpa), 0) AS total_variance,
           nullif(nullif(avg((gpa = 4)::INTEGER), 0), 1) AS p
    FROM used
    GROUP BY factor_name
)
SELECT factor_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS level_count,
       sum(n * variance) / sum(n) AS within_variance,
       1 - within_variance / max(total_variance) AS explained_share,
       sum(pow(hits - n * p, 2) / (n * p) + pow(n - hits - n * (1 - p), 2) / (n * (1 - p)))
           AS chi_square
FROM (SELECT unnest(['race', 'romantic', 'goout', 'has_job', 'parent_education', 'school_id'])
                 AS factor_name)
LEFT JOIN levels USING (factor_name)
LEFT JOIN totals USING (factor_name)
GROUP BY factor_name
