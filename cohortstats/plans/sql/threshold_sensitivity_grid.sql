SELECT lowest::INTEGER AS min_goout, highest::INTEGER AS max_attendance_percent,
       count(record_id) AS match_count, count(*) FILTER (gpa = 4) AS perfect_gpa_count,
       avg(gpa) AS avg_gpa, median(gpa) AS median_gpa
FROM (FROM range(1, 6) g(lowest), range(50, 101, 5) a(highest))
LEFT JOIN student_records ON goout >= lowest AND attendancerate <= highest / 100
GROUP BY lowest, highest
