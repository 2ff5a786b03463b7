SELECT romantic, race, max(gpa) AS max_gpa
FROM student_records
GROUP BY romantic, race
