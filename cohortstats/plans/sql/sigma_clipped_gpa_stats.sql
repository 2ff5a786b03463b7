WITH RECURSIVE kept AS (
    SELECT romantic, race, gpa, 0 AS pass_no FROM student_records WHERE isfinite(gpa)
    UNION ALL
    SELECT romantic, race, gpa, pass_no + 1
    FROM (SELECT *, abs(gpa - avg(gpa) OVER peers) > 3 * stddev_pop(gpa) OVER peers + 1e-9 AS wild
          FROM kept
          WINDOW peers AS (PARTITION BY romantic, race))
    QUALIFY NOT wild AND bool_or(wild) OVER (PARTITION BY romantic, race)
)
SELECT romantic, race, max(count(*)) OVER (PARTITION BY romantic, race) AS value_count,
       count(*) AS kept_count, pass_no AS round_count, avg(gpa) AS avg_gpa,
       stddev_pop(gpa) AS std_gpa, min(gpa) AS min_gpa, max(gpa) AS max_gpa
FROM kept
GROUP BY romantic, race, pass_no
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY romantic, race)
