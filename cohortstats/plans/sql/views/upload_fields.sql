-- The unquoted, trimmed fields of each uploaded line that is not blank; null if it is misquoted.
WITH lines AS (
    SELECT file_id, line_no,
           CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279))
                THEN substr(line_text, 2) ELSE line_text END AS line
    FROM upload_lines
), pieces AS (
    SELECT *, list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS untrimmed
    FROM lines
    WHERE trim(line, ' ') <> ''
)
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
            THEN list_transform(untrimmed, lambda f: trim(f, ' ')) END AS fields
FROM pieces
