SELECT 'threshold' AS folder_name, count(*) AS row_count
FROM student_records
WHERE goout >= 3 AND attendancerate <= 0.8
UNION ALL
SELECT 'group', count(*) FROM (SELECT DISTINCT romantic, race FROM student_records)
UNION ALL
SELECT 'GPA_by_GoOut', count(*) FROM (SELECT DISTINCT goout FROM student_records)
