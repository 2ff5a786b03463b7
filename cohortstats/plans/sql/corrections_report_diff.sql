WITH states AS (
    SELECT record_id, school_id, gpa, false AS is_after FROM unique_records
    UNION ALL
    SELECT record_id, school_id, gpa, true FROM corrected_records
)
SELECT school_id,
       count(*) FILTER (NOT is_after) AS count_before,
       count(*) FILTER (is_after) AS count_after,
       count(*) FILTER (NOT is_after AND gpa = 4) AS perfect_before,
       count(*) FILTER (is_after AND gpa = 4) AS perfect_after,
       avg(gpa) FILTER (NOT is_after) AS avg_before,
       avg(gpa) FILTER (is_after) AS avg_after,
       median(gpa) FILTER (NOT is_after) AS median_before,
       median(gpa) FILTER (is_after) AS median_after
FROM states
GROUP BY school_id
HAVING bool_or(record_id IN (SELECT record_id FROM record_corrections))
