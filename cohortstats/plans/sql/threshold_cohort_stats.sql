WITH marked AS (
    SELECT *, coalesce(goout >= 3 AND attendancerate <= 0.8, false) AS in_cohort
    FROM student_records
)
SELECT romantic, race, in_cohort, count(*) AS total_count,
       count(*) FILTER (gpa = 4) / count(*) * 100 AS perfect_gpa_percentage,
       avg(gpa) AS avg_gpa,
       sqrt(coalesce(var_pop(gpa) FILTER (isfinite(gpa)), 0) + 0 * sum(gpa)) AS std_gpa,
       median(gpa) AS median_gpa,
       first(gpa ORDER BY repeats DESC, gpa) FILTER (gpa IS NOT NULL) AS mode_gpa
FROM (SELECT *, count(*) OVER (PARTITION BY romantic, race, in_cohort, gpa) AS repeats
      FROM marked)
GROUP BY romantic, race, in_cohort
