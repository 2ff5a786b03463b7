SELECT class_id, coalesce(list_count(gpa_list), 0) AS value_count,
       list_median(gpa_list) AS median_gpa
FROM class_gpa_lists
