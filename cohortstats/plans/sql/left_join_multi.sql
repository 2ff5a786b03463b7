WITH stats AS (
    SELECT romantic, race,
           avg(gpa) AS avg_gpa,
           median(gpa) AS median_gpa,
           first(gpa ORDER BY repeats DESC, gpa) FILTER (gpa IS NOT NULL) AS mode_gpa
    FROM (SELECT *, count(*) OVER (PARTITION BY romantic, race, gpa) AS repeats
          FROM student_records)
    GROUP BY romantic, race
)
SELECT romantic, race, a.avg_gpa, b.median_gpa, b.mode_gpa
FROM stats a LEFT JOIN stats b USING (romantic, race)
