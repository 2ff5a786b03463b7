WITH rates AS (
    SELECT school_id,
           count(*) AS total_count,
           count(*) FILTER (gpa = 4) AS perfect_gpa_count,
           count(*) FILTER (gpa = 4) / count(*) * 100 AS perfect_gpa_percentage
    FROM student_records
    GROUP BY school_id
    HAVING count(*) >= 30
)
SELECT region_name,
       (row_number() OVER (
           PARTITION BY region_name
           ORDER BY perfect_gpa_count / total_count DESC, total_count DESC, school_id
       ))::INTEGER AS region_rank,
       school_id, school_name, total_count, perfect_gpa_count, perfect_gpa_percentage
FROM rates JOIN schools USING (school_id)
QUALIFY region_rank <= 10
