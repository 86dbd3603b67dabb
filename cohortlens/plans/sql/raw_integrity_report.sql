WITH findings(table_name, check_name, n_bad) AS (
    SELECT 'student_vle', 'no_enrollment', count(*)
    FROM student_vle ANTI JOIN student_info USING (code_module, code_presentation, id_student)
    UNION ALL SELECT 'student_vle', 'unknown_site', count(*)
    FROM student_vle ANTI JOIN vle USING (id_site)
    UNION ALL SELECT 'student_vle', 'repeated_row', count(*) - count(DISTINCT student_vle)
    FROM student_vle
    UNION ALL SELECT 'student_vle', 'late_row', count(*)
    FROM student_vle WHERE load_day > date + 1
    UNION ALL SELECT 'student_assessment', 'unknown_assessment', count(*)
    FROM student_assessment ANTI JOIN assessments USING (id_assessment)
    UNION ALL SELECT 'student_assessment', 'no_enrollment', count(*)
    FROM $submissions_with_due_dates
    ANTI JOIN student_info USING (code_module, code_presentation, id_student)
    UNION ALL SELECT 'student_assessment', 'repeated_key',
                     count(*) - count(DISTINCT (id_assessment, id_student))
    FROM student_assessment
    UNION ALL SELECT 'student_assessment', 'score_out_of_range', count(*)
    FROM student_assessment WHERE score < 0 OR score > 100
    UNION ALL SELECT 'vle', 'repeated_key', count(*) - count(DISTINCT id_site)
    FROM vle
    UNION ALL SELECT 'student_info', 'unknown_result', count(*)
    FROM student_info
    WHERE coalesce(final_result, '') NOT IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')
),
sizes(table_name, n_rows) AS (
    SELECT 'student_vle', count(*) FROM student_vle
    UNION ALL SELECT 'student_assessment', count(*) FROM student_assessment
    UNION ALL SELECT 'vle', count(*) FROM vle
    UNION ALL SELECT 'student_info', count(*) FROM student_info
)
SELECT * FROM findings JOIN sizes USING (table_name)
