SELECT record_id, age, gpa, if(age > avg_age, 'above', 'below') AS side, avg_age
FROM (SELECT *, avg(age) OVER () AS avg_age FROM student_records)
WHERE age <> avg_age
