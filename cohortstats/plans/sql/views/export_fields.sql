-- The unquoted fields of each record of the student export.
SELECT list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
FROM export_lines
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
