SELECT r.record_id, r.student_id, r.school_id, r.recorded_at, r.gpa, region_name, sector,
       response_id, submitted_at, sleep_hours, has_internet, home_language
FROM unique_records r
LEFT JOIN schools USING (school_id)
LEFT JOIN student_surveys s ON s.student_id = r.student_id AND submitted_at <= r.recorded_at
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY submitted_at DESC, response_id DESC) = 1
