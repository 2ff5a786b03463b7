WITH modes AS (
    SELECT class_id, gpa, count(*) AS repeats
    FROM (SELECT class_id, unnest(gpa_list) AS gpa FROM class_gpa_lists)
    WHERE gpa IS NOT NULL
    GROUP BY class_id, gpa
    QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY count(*) DESC, gpa) = 1
)
SELECT class_id, school_id, gpa AS mode_gpa
FROM class_gpa_lists LEFT JOIN modes USING (class_id)
