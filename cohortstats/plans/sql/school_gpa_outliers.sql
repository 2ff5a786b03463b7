WITH centred AS (
    SELECT record_id, school_id, gpa, median(gpa) OVER (PARTITION BY school_id) AS median_gpa
    FROM unique_records
    WHERE school_id IS NOT NULL AND isfinite(gpa)
)
SELECT *, median(abs(gpa - median_gpa)) OVER (PARTITION BY school_id) AS mad_gpa
FROM centred
QUALIFY mad_gpa > 0 AND abs(gpa - median_gpa) > 3 * 1.4826 * mad_gpa
