SELECT romantic, race, (place - 1) // 1000 + 1 AS page_no, list(gpa ORDER BY gpa) AS gpa_list
FROM (SELECT *, row_number() OVER (PARTITION BY romantic, race ORDER BY gpa) AS place
      FROM student_records
      WHERE gpa IS NOT NULL)
GROUP BY ALL
