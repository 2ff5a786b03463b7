SELECT class_id, school_id, list_median(gpa_list) AS median_gpa FROM class_gpa_lists
