-- One row per cell of four tables. Column "present" is its text, or null if it is missing.
WITH raw_cells AS (
    SELECT 'student_records' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, CAST(COLUMNS(*) AS VARCHAR)
          FROM student_records)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    JOIN (SELECT row_number() OVER () AS column_no, column_name, column_type
          FROM (DESCRIBE student_records)) USING (column_name)
    UNION ALL
    SELECT 'student_surveys' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, CAST(COLUMNS(*) AS VARCHAR)
          FROM student_surveys)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    JOIN (SELECT row_number() OVER () AS column_no, column_name, column_type
          FROM (DESCRIBE student_surveys)) USING (column_name)
    UNION ALL
    SELECT 'record_corrections' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, CAST(COLUMNS(*) AS VARCHAR)
          FROM record_corrections)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    JOIN (SELECT row_number() OVER () AS column_no, column_name, column_type
          FROM (DESCRIBE record_corrections)) USING (column_name)
    UNION ALL
    SELECT 'schools' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, CAST(COLUMNS(*) AS VARCHAR)
          FROM schools)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    JOIN (SELECT row_number() OVER () AS column_no, column_name, column_type
          FROM (DESCRIBE schools)) USING (column_name)
)
SELECT table_name, row_no, column_no::INTEGER AS column_no, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       CASE WHEN column_type <> 'DOUBLE' THEN cell
            WHEN cell = '-0.0' THEN '0.0'
            WHEN cell NOT LIKE '%nan' THEN cell END AS present,
       CASE WHEN column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN try_cast(present AS DOUBLE)
            WHEN column_type = 'BOOLEAN' THEN (cell = 'true')::DOUBLE END AS number,
       CASE WHEN column_type IN ('DATE', 'TIMESTAMP') THEN try_cast(cell AS TIMESTAMP) END AS moment
FROM raw_cells
