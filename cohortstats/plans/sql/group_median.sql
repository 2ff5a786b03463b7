SELECT romantic, race, median(gpa) AS median_gpa
FROM student_records
GROUP BY romantic, race
