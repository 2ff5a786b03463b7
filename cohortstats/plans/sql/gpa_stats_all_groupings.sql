WITH copies AS (
    SELECT coalesce(nullif(concat_ws(',', if(a, 'romantic', NULL), if(b, 'race', NULL),
                                     if(c, 'goout', NULL)), ''), 'all') AS grouped_by,
           if(a, romantic, NULL) AS romantic, if(b, race, NULL) AS race,
           if(c, goout, NULL) AS goout, gpa
    FROM student_records, (VALUES (true), (false)) x(a), (VALUES (true), (false)) y(b),
         (VALUES (true), (false)) z(c)
)
SELECT grouped_by, romantic, race, goout, count(*) AS row_count,
       avg(gpa) AS avg_gpa,
       sqrt(coalesce(var_pop(gpa) FILTER (isfinite(gpa)), 0) + 0 * sum(gpa)) AS std_gpa,
       coalesce(var_pop(gpa) FILTER (isfinite(gpa)), 0) + 0 * sum(gpa) AS var_gpa,
       max(gpa) AS max_gpa,
       min(gpa) AS min_gpa,
       median(gpa) AS median_gpa,
       first(gpa ORDER BY repeats DESC, gpa) FILTER (gpa IS NOT NULL) AS mode_gpa
FROM (SELECT *, count(*) OVER (PARTITION BY grouped_by, romantic, race, goout, gpa) AS repeats
      FROM copies)
GROUP BY grouped_by, romantic, race, goout
