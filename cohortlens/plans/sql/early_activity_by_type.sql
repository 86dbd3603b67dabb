SELECT coalesce(activity_type, '(unknown)') AS activity_type, at_risk, count(*) AS n_rows,
       coalesce(sum(sum_click), 0)::BIGINT AS total_clicks,
       count(DISTINCT (code_module, code_presentation, id_student)) AS n_enrollments
FROM student_vle
JOIN $labelled_enrollments USING (code_module, code_presentation, id_student)
LEFT JOIN (SELECT DISTINCT * FROM vle WHERE activity_type IS NOT NULL) USING (id_site)
WHERE date <= 21
GROUP BY ALL
