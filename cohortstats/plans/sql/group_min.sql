SELECT romantic, race, min(gpa) AS min_gpa
FROM student_records
GROUP BY romantic, race
