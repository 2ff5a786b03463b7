SELECT romantic, race,
       first(gpa ORDER BY repeats DESC, gpa) FILTER (gpa IS NOT NULL) AS mode_gpa
FROM (SELECT *, count(*) OVER (PARTITION BY romantic, race, gpa) AS repeats
      FROM student_records)
GROUP BY romantic, race
