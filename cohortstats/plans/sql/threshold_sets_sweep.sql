WITH pieces AS (
    SELECT rule_set, string_split(arg_text, ',') AS piece FROM threshold_args
), arguments AS (
    SELECT rule_set,
           list_position(
               ['age', 'romantic', 'goout', 'attendancerate', 'gpa', 'free_time', 'test_score'],
               lower(trim(piece[1], ' '))) AS place,
           try_cast(trim(piece[2], ' ') AS DOUBLE) AS bound,
           lower(piece[3]) = 'true' AS is_max,
           coalesce(
               len(piece) = 3 AND place IS NOT NULL AND isfinite(bound) AND regexp_full_match(
                   trim(piece[2], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'),
               false) AS is_valid
    FROM pieces
), rule_sets AS (
    SELECT rule_set, bool_and(is_valid) AS is_valid FROM arguments GROUP BY rule_set
), records AS (
    SELECT row_number() OVER () AS row_no, gpa,
           [age, romantic, goout, attendancerate, gpa, free_time, test_score] AS v
    FROM student_records
), matches AS (
    SELECT rule_set, row_no, min(gpa) AS gpa
    FROM arguments, records
    GROUP BY rule_set, row_no
    HAVING bool_and(coalesce(if(is_max, v[place] <= bound, v[place] >= bound), false))
)
SELECT rule_set, is_valid,
       if(is_valid, count(row_no), NULL) AS match_count,
       if(is_valid, count(*) FILTER (gpa = 4), NULL) AS perfect_gpa_count,
       if(is_valid, avg(gpa), NULL) AS avg_gpa
FROM rule_sets LEFT JOIN matches USING (rule_set)
GROUP BY rule_set, is_valid
