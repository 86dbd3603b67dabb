WITH first_clicks AS (
    SELECT code_module, code_presentation, id_student,
           sum(sum_click)::BIGINT AS clicks, count(DISTINCT date) AS n_days
    FROM student_vle WHERE load_day <= 22 AND date <= 21 GROUP BY ALL
),
first_marks AS (
    SELECT code_module, code_presentation, id_student,
           count(score) FILTER (date_submitted <= 21) AS n_sent
    FROM student_assessment JOIN assessments USING (id_assessment)
    WHERE load_day <= 22 GROUP BY ALL HAVING min(date) <= 21
)
SELECT s.* EXCLUDE (window_day, at_risk), coalesce(clicks, 0) AS clicks_before,
       coalesce(n_days, 0) AS active_days_before, coalesce(n_sent, 0) AS submissions_before
FROM $weekly_feature_snapshots AS s
LEFT JOIN first_clicks USING (code_module, code_presentation, id_student)
LEFT JOIN first_marks USING (code_module, code_presentation, id_student)
WHERE window_day = 21
