SELECT romantic, race, gpa, count(*) AS gpa_count,
       row_number() OVER (
           PARTITION BY romantic, race ORDER BY count(*) DESC, gpa NULLS LAST) AS frequency_rank
FROM student_records
GROUP BY romantic, race, gpa
