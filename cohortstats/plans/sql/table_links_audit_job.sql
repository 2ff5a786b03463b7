WITH links (child_table, column_name, parent_table) AS (
    VALUES ('student_records', 'school_id', 'schools'),
           ('record_corrections', 'school_id', 'schools'),
           ('class_gpa_lists', 'school_id', 'schools'),
           ('record_corrections', 'record_id', 'student_records'),
           ('student_surveys', 'student_id', 'student_records')
), ids (table_name, column_name, id) AS (
    SELECT 'student_records', 'school_id', school_id FROM student_records
    UNION ALL SELECT 'student_records', 'record_id', record_id FROM student_records
    UNION ALL SELECT 'student_records', 'student_id', student_id FROM student_records
    UNION ALL SELECT 'record_corrections', 'school_id', school_id FROM record_corrections
    UNION ALL SELECT 'record_corrections', 'record_id', record_id FROM record_corrections
    UNION ALL SELECT 'class_gpa_lists', 'school_id', school_id FROM class_gpa_lists
    UNION ALL SELECT 'student_surveys', 'student_id', student_id FROM student_surveys
    UNION ALL SELECT 'schools', 'school_id', school_id FROM schools
), children AS (
    SELECT links AS link, id FROM links JOIN ids USING (column_name) WHERE table_name = child_table
), parents AS (
    SELECT links AS link, id FROM links JOIN ids USING (column_name) WHERE table_name = parent_table
), orphans AS (
    FROM children ANTI JOIN parents USING (link, id)
), unused AS (
    FROM parents ANTI JOIN children USING (link, id)
), pairs AS (
    FROM children JOIN parents USING (link, id)
)
SELECT child_table, column_name, parent_table,
       (SELECT count(*) FROM children WHERE link = own) AS row_count,
       (SELECT count(*) - count(id) FROM children WHERE link = own) AS null_count,
       (SELECT count(id) FROM orphans WHERE link = own) AS orphan_count,
       (SELECT count(DISTINCT id) FROM orphans WHERE link = own) AS orphan_id_count,
       (SELECT count(DISTINCT id) FROM unused WHERE link = own) AS unused_id_count,
       (SELECT count(*) FROM pairs WHERE link = own) AS pair_count
FROM (SELECT *, links AS own FROM links)
