SELECT code_module, code_presentation, id_student,
       coalesce(sum(sum_click), 0)::BIGINT AS total_clicks, count(DISTINCT date) AS active_days,
       min(date) AS first_activity_day, max(date) AS last_activity_day
FROM student_vle
GROUP BY ALL
