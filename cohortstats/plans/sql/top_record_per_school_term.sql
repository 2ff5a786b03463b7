SELECT school_id, term, record_id, student_id, gpa, attendancerate
FROM student_records
QUALIFY row_number() OVER (
    PARTITION BY school_id, term
    ORDER BY gpa DESC NULLS LAST, attendancerate DESC NULLS LAST, record_id) = 1
