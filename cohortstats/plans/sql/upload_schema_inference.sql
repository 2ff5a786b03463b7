WITH header_columns AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS column_name,
           unnest(generate_series(1, len(fields))) AS column_no
    FROM upload_fields
    WHERE line_no = 1
), cells AS (
    SELECT h.file_id, column_no, column_name, line_no,
           CASE WHEN lower(fields[column_no]) NOT IN ('', 'na', 'n/a', 'null')
                THEN fields[column_no] END AS cell,
           regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole
    FROM header_columns h
    LEFT JOIN upload_fields l ON l.file_id = h.file_id AND line_no > 1 AND len(fields) = width
)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(is_whole) AND count(try_cast(cell AS INTEGER)) = count(cell) THEN 'int'
            WHEN bool_and(is_whole) AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
                 AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
            ELSE 'string' END AS data_type,
       count(cell) AS value_count,
       count(line_no) - count(cell) AS missing_count
FROM cells
GROUP BY file_id, column_no, column_name
