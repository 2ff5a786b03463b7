SELECT CASE grouping(region_name, district_id)
           WHEN 0 THEN 'district' WHEN 1 THEN 'region' ELSE 'all' END AS level_name,
       region_name, district_id, count(*) AS total_count,
       count(DISTINCT student_id) AS student_count,
       count(*) FILTER (gpa = 4) / count(*) * 100 AS perfect_gpa_percentage,
       avg(gpa) AS avg_gpa,
       sqrt(coalesce(var_pop(gpa) FILTER (isfinite(gpa)), 0) + 0 * sum(gpa)) AS std_gpa,
       median(gpa) AS median_gpa
FROM student_records LEFT JOIN schools USING (school_id)
GROUP BY ROLLUP (region_name, district_id)
HAVING count(*) > 0
