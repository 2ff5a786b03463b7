WITH latest AS (
    SELECT student_id, COLUMNS('^q[0-9]+$')
    FROM student_surveys
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY submitted_at DESC NULLS LAST, response_id DESC) = 1
), gpas AS (
    SELECT student_id, avg(gpa) AS gpa FROM unique_records WHERE gpa IS NOT NULL GROUP BY student_id
), answers AS (
    SELECT question, answer, gpa, avg(answer) OVER (PARTITION BY question) AS mean
    FROM latest UNPIVOT (answer FOR question IN (COLUMNS(* EXCLUDE (student_id))))
    JOIN gpas USING (student_id)
    WHERE answer BETWEEN 1 AND 5
)
SELECT question, count(answer) AS student_count, max(mean) AS avg_answer,
       avg(gpa) FILTER (answer > mean) AS avg_gpa_above,
       avg(gpa) FILTER (answer < mean) AS avg_gpa_below
FROM (SELECT printf('q%02d', n) AS question FROM range(1, 25) r(n))
LEFT JOIN answers USING (question)
GROUP BY question
