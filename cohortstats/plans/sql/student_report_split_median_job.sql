SELECT romantic, race, median(gpa)::FLOAT AS median_gpa
FROM export_records
GROUP BY romantic, race
