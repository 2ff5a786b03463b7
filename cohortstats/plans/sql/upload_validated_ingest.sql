WITH headers AS (
    SELECT file_id,
           list_transform(fields, lambda f: lower(regexp_replace(f, '[^A-Za-z]', '', 'g'))) AS names
    FROM upload_fields
    WHERE line_no = 1
), lines AS (
    SELECT file_id, line_no, names,
           list_transform(
               fields, lambda f: if(lower(f) IN ('', 'na', 'n/a', 'null'), NULL, f)) AS cells
    FROM upload_fields LEFT JOIN headers USING (file_id)
    WHERE line_no > 1
), matched AS (
    SELECT *,
           cells[list_position(names, 'studentid')] AS student_id,
           cells[list_position(names, 'age')] AS age,
           cells[list_position(names, 'race')] AS race,
           cells[list_position(names, 'romantic')] AS romantic,
           cells[list_position(names, 'goout')] AS goout,
           cells[list_position(names, 'attendancerate')] AS attendancerate,
           cells[list_position(names, 'gpa')] AS gpa
    FROM lines
), judged AS (
    SELECT *,
           CASE WHEN names IS NULL OR NOT list_contains(names, 'gpa') THEN 'header'
                WHEN cells IS NULL OR len(cells) <> len(names) THEN 'shape'
                WHEN NOT regexp_full_match(student_id, '[+-]?[0-9]+')
                  OR student_id IS NOT NULL AND try_cast(student_id AS BIGINT) IS NULL
                  OR NOT regexp_full_match(age, '[+-]?[0-9]+')
                  OR age IS NOT NULL AND try_cast(age AS INTEGER) IS NULL
                  OR NOT regexp_full_match(romantic, '[+-]?[0-9]+')
                  OR romantic IS NOT NULL AND try_cast(romantic AS INTEGER) IS NULL
                  OR NOT regexp_full_match(goout, '[+-]?[0-9]+')
                  OR goout IS NOT NULL AND try_cast(goout AS INTEGER) IS NULL
                  OR NOT regexp_full_match(attendancerate, '[+-]?[0-9]+([.][0-9]+)?')
                  OR NOT regexp_full_match(gpa, '[+-]?[0-9]+([.][0-9]+)?')
                THEN 'number'
                ELSE 'ok' END AS status
    FROM matched
)
SELECT file_id, line_no, status,
       if(status = 'ok', try_cast(student_id AS BIGINT), NULL) AS student_id,
       if(status = 'ok', try_cast(age AS INTEGER), NULL) AS age,
       if(status = 'ok', try_cast(race AS VARCHAR), NULL) AS race,
       if(status = 'ok', try_cast(romantic AS INTEGER), NULL) AS romantic,
       if(status = 'ok', try_cast(goout AS INTEGER), NULL) AS goout,
       if(status = 'ok', try_cast(attendancerate AS DOUBLE), NULL) AS attendancerate,
       if(status = 'ok', try_cast(gpa AS DOUBLE), NULL) AS gpa
FROM judged
