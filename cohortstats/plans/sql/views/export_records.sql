-- The typed records of the student export.
SELECT try_cast(fields[1] AS BIGINT) AS student_id,
       try_cast(fields[2] AS BIGINT) AS school_id,
       try_cast(fields[3] AS INTEGER) AS age,
       nullif(fields[4], '') AS race,
       try_cast(fields[5] AS INTEGER) AS romantic,
       try_cast(fields[6] AS INTEGER) AS goout,
       try_cast(fields[7] AS DOUBLE) AS attendancerate,
       try_cast(fields[8] AS DOUBLE) AS gpa,
       try_cast(fields[9] AS DOUBLE) AS study_hours,
       nullif(fields[10], '') AS remarks
FROM export_fields
