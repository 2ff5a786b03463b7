WITH stacked AS (
    SELECT term,
           unnest(['goout', 'attendancerate', 'gpa', 'test_score']) AS column_name,
           unnest([goout, attendancerate, gpa, test_score]) AS raw_value
    FROM student_records
), numbers AS (
    SELECT *, if(isnan(raw_value), NULL, raw_value) AS v FROM stacked
), terms AS (
    SELECT term, lag(term) OVER (ORDER BY term) AS previous_term
    FROM (SELECT DISTINCT term FROM student_records WHERE term IS NOT NULL)
    QUALIFY previous_term IS NOT NULL
), pooled AS (
    SELECT t.term, column_name, previous_term, v,
           if(n.term = t.term, v, NULL) AS later, if(n.term < t.term, v, NULL) AS earlier
    FROM terms t JOIN numbers n ON n.term IN (t.term, t.previous_term)
), shares AS (
    SELECT *, count(later) OVER upto / nullif(count(later) OVER whole, 0)
              - count(earlier) OVER upto / nullif(count(earlier) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY term, column_name),
           upto AS (PARTITION BY term, column_name ORDER BY v)
)
SELECT term, column_name, previous_term, count(later) AS value_count,
       count(earlier) AS previous_count, avg(later) AS avg_value, avg(earlier) AS previous_avg,
       max(abs(gap)) AS max_share_gap
FROM shares
GROUP BY term, column_name, previous_term
