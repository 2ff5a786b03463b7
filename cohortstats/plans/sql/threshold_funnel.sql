WITH stages AS (
    SELECT term, gpa, 1 AS rule_no, true AS entered, goout >= 3 AS met FROM student_records
    UNION ALL
    SELECT term, gpa, 2, goout >= 3, attendancerate <= 0.8 FROM student_records
)
SELECT term, rule_no,
       count(*) FILTER (entered) AS entered_count,
       count(*) FILTER (entered AND met IS NULL) AS null_count,
       count(*) FILTER (entered AND NOT met) AS failed_count,
       count(*) FILTER (entered AND met) AS passed_count,
       count(*) FILTER (met) AS alone_count,
       avg(gpa) FILTER (entered AND met) AS avg_gpa
FROM stages
GROUP BY term, rule_no
