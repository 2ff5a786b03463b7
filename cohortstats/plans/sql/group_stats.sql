SELECT romantic, race,
       avg(gpa) AS avg_gpa,
       sqrt(coalesce(var_pop(gpa) FILTER (isfinite(gpa)), 0) + 0 * sum(gpa)) AS std_gpa,
       coalesce(var_pop(gpa) FILTER (isfinite(gpa)), 0) + 0 * sum(gpa) AS var_gpa,
       max(gpa) AS max_gpa,
       min(gpa) AS min_gpa,
       median(gpa) AS median_gpa,
       first(gpa ORDER BY repeats DESC, gpa) FILTER (gpa IS NOT NULL) AS mode_gpa
FROM (SELECT *, count(*) OVER (PARTITION BY romantic, race, gpa) AS repeats
      FROM student_records)
GROUP BY romantic, race
