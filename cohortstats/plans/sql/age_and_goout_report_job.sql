WITH overall AS (SELECT avg(age) AS mean_age FROM export_records)
SELECT goout, avg(gpa) AS avg_gpa,
       count(*) AS total_count,
       count(*) FILTER (gpa = 4) AS perfect_gpa_count,
       count(*) FILTER (gpa = 4) / count(*) * 100 AS perfect_gpa_percentage,
       (FROM overall) AS avg_age,
       (SELECT avg(gpa) FROM export_records WHERE age > (FROM overall)) AS avg_gpa_young,
       (SELECT avg(gpa) FROM export_records WHERE age < (FROM overall)) AS avg_gpa_old
FROM export_records
GROUP BY goout
