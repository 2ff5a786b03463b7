SELECT max(mean) AS split_mean,
       count(*) FILTER (age > mean) AS above_count,
       count(*) FILTER (age < mean) AS below_count,
       avg(gpa) FILTER (age > mean) AS avg_gpa_above,
       avg(gpa) FILTER (age < mean) AS avg_gpa_below
FROM (SELECT *, avg(age) OVER () AS mean FROM student_records)
