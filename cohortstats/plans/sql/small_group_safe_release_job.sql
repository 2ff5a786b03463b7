WITH sized AS (
    SELECT *, count(DISTINCT student_id) OVER (PARTITION BY school_id, romantic, race) AS students
    FROM unique_records
    WHERE student_id IS NOT NULL AND school_id IS NOT NULL AND gpa BETWEEN 0 AND 4
), ranked AS (
    SELECT *,
           count(DISTINCT if(students < 10, student_id, NULL)) OVER (PARTITION BY school_id) AS pool,
           rank() OVER (PARTITION BY school_id, students < 10
                        ORDER BY students, romantic NULLS FIRST, race NULLS FIRST) AS place
    FROM sized
), marked AS (
    SELECT *, students < 10 OR pool BETWEEN 1 AND 9 AND place = 1 AS pooled FROM ranked
)
SELECT school_id, pooled, if(pooled, NULL, romantic) AS romantic, if(pooled, NULL, race) AS race,
       count(DISTINCT student_id) AS student_count, count(*) AS record_count,
       avg(gpa) AS avg_gpa, median(gpa) AS median_gpa
FROM marked
GROUP BY 1, 2, 3, 4
HAVING student_count >= 10
