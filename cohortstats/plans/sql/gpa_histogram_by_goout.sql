WITH binned AS (
    SELECT goout, CASE WHEN gpa < 0 THEN -1 WHEN gpa < 4 THEN floor(gpa * 4)
                       WHEN gpa = 4 THEN 16 ELSE 17 END AS bin
    FROM student_records
    WHERE gpa IS NOT NULL
)
SELECT goout, bin_no::INTEGER AS bin_no, count(*) FILTER (bin = bin_no) AS row_count,
       count(*) FILTER (bin = bin_no) / count(*) * 100 AS row_percentage,
       count(*) FILTER (bin <= bin_no) / count(*) * 100 AS cumulative_percentage
FROM binned, range(-1, 18) bins(bin_no)
GROUP BY goout, bin_no
