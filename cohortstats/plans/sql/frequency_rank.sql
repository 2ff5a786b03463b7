SELECT school_id, age, count(*) AS row_count,
       row_number() OVER (
           PARTITION BY school_id ORDER BY count(*) DESC, age NULLS LAST) AS frequency_rank
FROM student_records
GROUP BY school_id, age
