SELECT record_id, school_id, term, gpa,
       rank() OVER (PARTITION BY school_id, term ORDER BY gpa DESC) AS school_rank,
       count(*) OVER (PARTITION BY school_id, term) AS school_size,
       cume_dist() OVER (PARTITION BY term ORDER BY gpa) * 100 AS term_percentile
FROM unique_records
WHERE gpa IS NOT NULL
