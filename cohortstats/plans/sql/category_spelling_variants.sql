WITH labels AS (
    SELECT 'race' AS column_name, race AS spelling FROM student_records
    UNION ALL SELECT 'parent_education', parent_education FROM student_records
    UNION ALL SELECT 'transport', transport FROM student_surveys
    UNION ALL SELECT 'best_subject', best_subject FROM student_surveys
), spellings AS (
    SELECT column_name, spelling, lower(trim(spelling, ' ')) AS folded, count(*) AS row_count
    FROM labels
    WHERE spelling IS NOT NULL
    GROUP BY column_name, spelling
)
SELECT *, first_value(spelling) OVER (
              PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS usual_spelling
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
