WITH texts AS (
    SELECT *, regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE item_id NOTNULL AND size > 0
), windows AS (
    SELECT doc_id, item_id, size,
           unnest([{'place': i, 'passage': array_to_string(words[i:i + size - 1], ' ')}
                   FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM texts JOIN sizes ON doc_id NOTNULL OR size = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows i USING (passage)
    WHERE d.doc_id NOTNULL AND i.item_id NOTNULL
)
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id NOTNULL
GROUP BY doc_id
