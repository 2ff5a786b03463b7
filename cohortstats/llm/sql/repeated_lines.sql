WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
    WHERE content != ''
), starts AS (
    SELECT doc_id, list(place) OVER ahead AS places, list(content) OVER ahead AS contents,
           count(*) OVER (PARTITION BY doc_id) AS n_filled
    FROM filled
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, n_filled, places[1] AS first_line, places[n] AS last_line, contents[1:n] AS run
    FROM starts, (VALUES (1), (2), (3)) AS lengths(n)
    WHERE n <= len(contents)
), later AS (
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), repeats AS (
    FROM later
    WHERE len(run) IN (3, n_filled)
       OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 50
), covered AS (
    SELECT *, EXISTS (FROM repeats r
                      WHERE r.doc_id = lines.doc_id AND place BETWEEN first_line AND last_line)
              AS removed
    FROM lines
), marked AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM marked
GROUP BY doc_id
