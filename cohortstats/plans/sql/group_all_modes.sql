SELECT romantic, race, gpa AS mode_gpa, count(*) AS mode_count
FROM student_records
WHERE gpa IS NOT NULL
GROUP BY romantic, race, gpa
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY romantic, race)
