WITH table_rows AS (
    SELECT table_name, count(*) AS width, count(*) - count(present) AS gaps,
           list(present ORDER BY column_no) AS content
    FROM table_cells
    GROUP BY table_name, row_no
)
SELECT table_name, count(*) AS row_count, max(width)::INTEGER AS column_count,
       sum(gaps)::BIGINT AS missing_cells,
       count(*) FILTER (gaps > 0) AS incomplete_rows,
       count(*) - count(DISTINCT content) AS duplicate_count
FROM table_rows
GROUP BY table_name
