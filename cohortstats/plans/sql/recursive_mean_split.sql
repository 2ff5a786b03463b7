WITH RECURSIVE members AS (
    SELECT 'r' AS band_path, attendancerate, gpa
    FROM student_records
    WHERE attendancerate BETWEEN 0 AND 1
    UNION ALL
    SELECT band_path || if(attendancerate > mean, 'a', 'b'), attendancerate, gpa
    FROM (SELECT *, avg(attendancerate) OVER (PARTITION BY band_path) AS mean FROM members)
    WHERE len(band_path) < 5 AND abs(attendancerate - mean) > 1e-9
)
SELECT band_path, count(*) AS row_count, avg(attendancerate) AS split_mean, avg(gpa) AS avg_gpa
FROM members
GROUP BY band_path
