-- The records after all corrections.
WITH winners AS (
    SELECT * FROM record_corrections
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT record_id, student_id, school_id, term, age, race, romantic, goout, attendancerate, gpa,
       correction_id
FROM winners
WHERE withdrawn IS NOT TRUE
UNION ALL
SELECT record_id, student_id, school_id, term, age, race, romantic, goout, attendancerate, gpa, NULL
FROM unique_records
WHERE record_id NOT IN (SELECT record_id FROM winners)
