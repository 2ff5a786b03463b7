WITH pooled AS (
    SELECT school_id, unnest(gpa_list) AS listed, NULL AS recorded FROM class_gpa_lists
    UNION ALL
    SELECT school_id, NULL, gpa FROM student_records
), shares AS (
    SELECT *, count(listed) OVER upto / nullif(count(listed) OVER whole, 0)
              - count(recorded) OVER upto / nullif(count(recorded) OVER whole, 0) AS gap
    FROM pooled
    WHERE school_id IS NOT NULL AND isfinite(coalesce(listed, recorded))
    WINDOW whole AS (PARTITION BY school_id),
           upto AS (PARTITION BY school_id ORDER BY coalesce(listed, recorded))
)
SELECT school_id, count(listed) AS list_count, count(recorded) AS record_count,
       avg(listed) AS list_avg, avg(recorded) AS record_avg, max(abs(gap)) AS max_share_gap
FROM shares
GROUP BY school_id
HAVING count(listed) > 0
