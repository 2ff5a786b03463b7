SELECT romantic, race, coalesce(var_pop(gpa) FILTER (isfinite(gpa)), 0) + 0 * sum(gpa) AS var_gpa
FROM student_records
GROUP BY romantic, race
