WITH header AS (
    SELECT string_split(min(line_text), ',') AS names FROM export_lines WHERE line_no = 1
), raw_cells AS (
    SELECT row_no, column_no, names[column_no] AS column_name, fields[column_no] AS field
    FROM (SELECT row_number() OVER () AS row_no, fields FROM export_fields),
         (SELECT names, unnest(generate_series(1, len(names))) AS column_no FROM header)
), cells AS (
    SELECT *, CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                   THEN field END AS cell
    FROM raw_cells
), types AS (
    SELECT column_no,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
                WHEN count(try_cast(cell AS DOUBLE)) FILTER (cell NOT LIKE '% %') = count(cell)
                THEN 'double'
                ELSE 'string' END AS data_type
    FROM cells
    GROUP BY column_no
), typed AS (
    SELECT *, CASE WHEN data_type <> 'string' THEN try_cast(cell AS DOUBLE) + 0 END AS number,
           CASE data_type WHEN 'integer' THEN try_cast(cell AS HUGEINT)::VARCHAR
                          WHEN 'double' THEN if(number = 0, '0', number::VARCHAR)
                          ELSE cell END AS canonical
    FROM cells JOIN types USING (column_no)
), records AS (
    SELECT list(canonical ORDER BY column_no) AS content FROM typed GROUP BY row_no
)
SELECT column_no::INTEGER AS column_no, column_name, data_type,
       count(*) - count(cell) AS null_count,
       count(DISTINCT [canonical]) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value,
       count(*) AS row_count,
       (SELECT count(*) - count(DISTINCT content) FROM records) AS duplicate_count
FROM typed
GROUP BY column_no, column_name, data_type
